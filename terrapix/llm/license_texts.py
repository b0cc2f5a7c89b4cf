"""Texts of common licences and the notices that announce them.

Longer licences are text files in ``license_files``, named by their identifier.
"""

from __future__ import annotations

from importlib import resources

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

LICENSE_TEXTS = (
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC0-1.0", "This work has been dedicated to the public domain under CC0 1.0."),
)
"""(license identifier, text) of every known text; one licence may have several."""

TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", "BSD License", "The BSD License",
                     'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", "BSD License", "The BSD License",
                     'BSD 3-Clause "New" or "Revised" License'),
    "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License"),
    "Unlicense": ("The Unlicense",),
}
"""Headings that licences without a title of their own are published under."""

LAST_TERM = "END OF TERMS AND CONDITIONS"
"""What follows this line explains how to apply the licence and is often left out."""


def entire_licenses() -> list[tuple[str, str]]:
    """(license identifier, text) of every entire licence in each form it is published in."""
    texts = [("MIT", MIT), ("ISC", ISC)]
    texts.append(("MIT", MIT.replace("permission notice shall", "permission notice (including the next paragraph) shall")))
    texts.append(("ISC", ISC.replace("and/or distribute", "and distribute")))
    for file in sorted(resources.files("terrapix.llm").joinpath("license_files").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        texts.append((file.name.removesuffix(".txt"), text))
        terms, last, _ = text.partition(LAST_TERM)
        if last:
            texts += [(texts[-1][0], terms), (texts[-1][0], terms + last)]
        if file.name.startswith("BSD-"):
            # conditions are also listed with bullets, which are no words
            bullets = text
            for number in "123":
                bullets = bullets.replace(f"\n{number}. ", "\n* ")
            texts.append((texts[-1][0], bullets))
    return texts + [(name, f"{title}\n\n{text}") for name, text in texts for title in TITLES.get(name, ())]
