"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes forwards and backwards, gives every position a
probability for each language, and averages them over the whole text.  It is
trained in NumPy by backpropagation through time on a bounded sample of
labelled texts; scoring runs over all texts in Spark tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrapix.functions.shipping import ship_package
from terrapix.llm.tables import read_text_table

HIDDEN = 5
"""Units of each direction; with more languages than four, one more than there are languages."""

SEGMENT_BYTES = 128
"""Texts are read in segments of this many bytes, many at a time."""

SEGMENTS_AT_ONCE = 2048
SAMPLE_TEXTS = 2000
"""Labelled texts that the network is fitted on: equally many of each language, chosen by a hash of their ids."""

PASSAGE_CHARACTERS = 2048
"""Length of the passage, from anywhere in the text, that the network is fitted on; texts are scored whole."""

TRAIN_BYTES = 48
TRAIN_STEPS = 160
TRAIN_BATCH = 384
UNKNOWN = "und"


class ByteNetwork:
    """Gated recurrent units in both directions and a linear output over languages.

    Parameters of direction f (forwards) and b: ``w`` (3H x 256) holds the input
    of each byte, ``u`` (3H x H) is recurrent, ``o`` (languages x H) is the output.
    The rows of ``w`` and ``u`` are the reset gate, the update gate and the candidate.
    Arrays have one column per text segment, so NumPy works along long rows.
    """

    def __init__(self, languages: list[str], seed: int = 7, hidden: int = HIDDEN):
        import numpy as np

        rng = np.random.default_rng(seed)
        self.languages = languages
        self.hidden = hidden
        self.parameters = {"c": np.zeros((len(languages), 1), np.float32)}
        for d in "fb":
            self.parameters |= {
                f"w{d}": rng.normal(0, 0.5, (3 * hidden, 256)).astype(np.float32),
                f"u{d}": rng.normal(0, hidden ** -0.5, (3 * hidden, hidden)).astype(np.float32),
                f"o{d}": rng.normal(0, 0.3, (len(languages), hidden)).astype(np.float32)}

    def _states(self, data, direction: str, keep: bool = False):
        """States after every position; with ``keep`` also what the backward pass needs."""
        import numpy as np

        w, u, n = self.parameters[f"w{direction}"], self.parameters[f"u{direction}"], self.hidden
        h = np.zeros((n, data.shape[1]), np.float32)
        out, kept = np.empty((len(data), n, data.shape[1]), np.float32), []
        for t in range(len(data)) if direction == "f" else range(len(data) - 1, -1, -1):
            x, r = w.take(data[t], axis=1), u @ h
            gates = x[:2 * n]
            gates += r[:2 * n]
            gates *= 0.5  # the logistic function of x is (tanh(x / 2) + 1) / 2
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            new = x[2 * n:]
            new += gates[:n] * r[2 * n:]
            np.tanh(new, out=new)
            if keep:
                kept.append((t, h, r[2 * n:], gates[:n], gates[n:], new))
            h = np.subtract(h, new, out=out[t])
            h *= gates[n:]
            h += new
        return out, kept

    def _outputs(self, forwards, backwards):
        import numpy as np

        p = self.parameters
        scores = p["of"] @ forwards
        scores += p["ob"] @ backwards
        scores += p["c"]
        scores -= scores.max(1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(1, keepdims=True)
        return scores

    def probabilities(self, data):
        """Probabilities (positions x languages x segments) for bytes ``data`` (positions x segments)."""
        return self._outputs(self._states(data, "f")[0], self._states(data, "b")[0])

    def gradients(self, data, labels):
        """Mean cross-entropy over all positions and its gradients, by backpropagation through time."""
        import numpy as np

        p, n = self.parameters, self.hidden
        states = {d: self._states(data, d, keep=True) for d in "fb"}
        error = self._outputs(states["f"][0], states["b"][0])
        chosen = (slice(None), labels, np.arange(len(labels)))
        loss = -np.log(error[chosen] + 1e-9).mean()
        error[chosen] -= 1
        error /= data.size
        grads = {"c": error.sum((0, 2))[:, None]}
        for d in "fb":
            out, kept = states[d]
            u, du, inputs = p[f"u{d}"], np.zeros_like(p[f"u{d}"]), np.empty((len(data), 3 * n, data.shape[1]), np.float32)
            grads[f"o{d}"] = np.matmul(error, out.transpose(0, 2, 1)).sum(0)
            carried = np.zeros((n, data.shape[1]), np.float32)
            for t, h, recurrent, reset, update, new in reversed(kept):
                dh = p[f"o{d}"].T @ error[t] + carried
                dnew = dh * (1 - update) * (1 - new * new)
                dupdate = dh * (h - new) * update * (1 - update)
                dreset = dnew * recurrent * reset * (1 - reset)
                inputs[t] = np.concatenate([dreset, dupdate, dnew])
                dr = np.concatenate([dreset, dupdate, dnew * reset])
                du += dr @ h.T
                carried = dh * update + u.T @ dr
            dw = [np.bincount(data.ravel(), inputs[:, k].ravel(), minlength=256) for k in range(3 * n)]
            grads |= {f"w{d}": np.stack(dw), f"u{d}": du}
        return loss, grads

    def fit(self, texts: list[bytes], labels: list[int], steps: int = TRAIN_STEPS, seed: int = 11) -> None:
        """Adam over random passages; languages are drawn equally often."""
        import numpy as np

        rng = np.random.default_rng(seed)
        by_label = [[t for t, l in zip(texts, labels) if l == k] for k in range(len(self.languages))]
        first = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        second = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(self.languages), TRAIN_BATCH)
            data = np.full((TRAIN_BYTES, TRAIN_BATCH), 32, np.uint8)
            for i, label in enumerate(chosen):
                text = by_label[label][rng.integers(len(by_label[label]))]
                start = rng.integers(max(1, len(text) - TRAIN_BYTES + 1))
                part = np.frombuffer(text, np.uint8)[start:start + TRAIN_BYTES]
                data[:len(part), i] = part
            _, grads = self.gradients(data, chosen)
            rate = 0.03 * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.parameters[k] -= (rate * first[k] / (1 - 0.9 ** step)
                                       / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def label(self, texts: list[bytes]):
        """Mean probability of each language over all positions of each text."""
        import numpy as np

        rows, owners, lengths = [], [], []
        total = np.zeros((len(texts), len(self.languages)))

        def score():
            data = np.frombuffer(b"".join(rows), np.uint8).reshape(-1, SEGMENT_BYTES).T
            valid = np.arange(SEGMENT_BYTES)[:, None] < np.array(lengths)
            found = (self.probabilities(np.ascontiguousarray(data)) * valid[:, None]).sum(0)
            np.add.at(total, owners, found.T)
            rows.clear(), owners.clear(), lengths.clear()

        for i, text in enumerate(texts):
            for at in range(0, len(text), SEGMENT_BYTES):
                part = text[at:at + SEGMENT_BYTES]
                rows.append(part.ljust(SEGMENT_BYTES))
                owners.append(i)
                lengths.append(len(part))
                if len(rows) == SEGMENTS_AT_ONCE:
                    score()
        if rows:
            score()
        return total / np.maximum(1, [len(t) for t in texts])[:, None]


def sample_passages(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """A passage and the language of at most ``sample_texts`` rows of (doc_id, text, lang), or one row per language if that is more.

    Every language gets an equal share, so a rare one is learnt from a table of
    any size.  Rows without text or language are never chosen; an empty table gives no row.
    """
    usable = labelled.where("lang IS NOT NULL AND text <> ''")
    spread = F.xxhash64("doc_id")
    # a share of the hashes that holds about twice the rows wanted, so that few are ordered
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    quota = F.greatest(F.lit(1), F.floor(F.lit(sample_texts) / F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))))
    shares = counts.select("lang", quota.alias("quota"), ((2 * quota + 50) / F.col("n")).alias("share"))
    start = 1 + F.pmod(F.xxhash64("doc_id", F.lit("start")), F.greatest(F.lit(1), F.length("text") - PASSAGE_CHARACTERS + 1))
    # one row per language, and the network holds an output for each of them in any case
    near = usable.join(F.broadcast(shares), "lang").where(F.shiftrightunsigned(spread, 11) / F.lit(2.0 ** 53) < F.col("share"))
    order = Window.partitionBy("lang").orderBy("h", "text")
    return near.select("lang", "quota", spread.alias("h"), F.substring("text", start, F.lit(PASSAGE_CHARACTERS)).alias("text")).withColumn(
        "i", F.row_number().over(order)).where("i <= quota").select("lang", "text", "h")


def train_network(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> ByteNetwork | None:
    """Fit a network on ``sample_passages`` of (doc_id, text, lang); None without labelled texts."""
    rows = sample_passages(labelled, sample_texts).orderBy("h", "lang", "text").collect()
    languages = sorted({r.lang for r in rows})
    if not languages:
        return None
    network = ByteNetwork(languages, hidden=max(HIDDEN, len(languages) + 1))
    network.fit([r.text.encode("utf-8", "replace") for r in rows], [languages.index(r.lang) for r in rows])
    return network


def _label_texts(network: ByteNetwork | None):
    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                known = [network is not None and any(map(str.isalpha, t)) for t in texts]
                names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
                if any(known):
                    found = network.label([t.encode("utf-8", "replace") if k else b"" for t, k in zip(texts, known)])
                    for i, k in enumerate(known):
                        if k:
                            names[i] = network.languages[int(found[i].argmax())]
                            scores[i] = min(1.0, float(found[i].max()))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                                 names=["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row, read from its whole text.

    NULL texts, texts without a letter, and all texts if there is no network
    are ``und`` with score 0.  Repeated rows are labelled one by one.
    """
    ship_package(docs.sparkSession)
    return docs.select("doc_id", "text").mapInArrow(_label_texts(network), "doc_id bigint, lang_pred string, score double")


def held_out() -> "F.Column":
    """A quarter of the documents, chosen by a checksum of the id, is never learnt from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a network trained on the documents that are not held out."""
    docs = read_text_table(spark, root, "documents")
    network = train_network(docs.where(~held_out()))
    return identify_languages(docs, network).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
