import numpy as np

from terrapix.functions.model import LinearModel
from terrapix.operators.patches import score_patches
from terrapix.sources.tables import BANDS, CLASSES, FEATURES

WEIGHTS = ((0.5, -1.0, 2.0, 0.1, 3.0, -0.5, -1.5), (0.2, 2.0, -3.0, 1.5, 0.0, 0.3, 3.0), (4.0, 3.0, -1.0, -5.0, -1.5, 0.0, -2.0))
BIAS = (0.1, -0.4, 0.3)


def reference(bands):
    b = {k: np.asarray(v, dtype=np.float32) for k, v in bands.items()}
    total = b["B5"] + b["B4"]
    pred, probs = [], []
    for i in range(len(total)):
        if total[i] == 0:
            pred.append(-1)
            probs.append([np.nan] * 3)
            continue
        nd = np.float32((b["B5"][i] - b["B4"][i]) / total[i])
        f = np.array([b[k][i] for k in BANDS] + [nd], dtype=np.float64)
        z = np.array(WEIGHTS) @ f + np.array(BIAS)
        e = np.exp(z)
        p = e / e.sum()
        pred.append(int(np.argmax(p)))
        probs.append(p.astype(np.float32).tolist())
    return pred, probs


def test_patch_scoring_matches_numpy(spark):
    model = LinearModel(1, 1, tuple(FEATURES), tuple(CLASSES), WEIGHTS, BIAS)
    rng = np.random.default_rng(5)
    rows = []
    for k in range(4):
        bands = {b: rng.uniform(0, 0.6, 12).astype(np.float32) for b in BANDS}
        bands["B4"][:3] = 0.0  # no-data pixels: B4 + B5 = 0
        bands["B5"][:3] = 0.0
        bands["B5"][5] = -bands["B4"][5]
        rows.append((f"f{k}", k, *[bands[b].tolist() for b in BANDS]))
    schema = "file string, end_offset bigint, " + ", ".join(f"{b} array<float>" for b in BANDS)
    df = spark.createDataFrame(rows, schema)
    out = {r["file"]: r for r in score_patches(df, model, ["file", "end_offset"]).collect()}
    for row in rows:
        bands = dict(zip(BANDS, row[2:]))
        pred, probs = reference(bands)
        got = out[row[0]]
        assert list(got["prediction"]) == pred
        for j, name in enumerate(["bare_prob", "veg_prob", "water_prob"]):
            np.testing.assert_allclose(np.array(got[name], dtype=np.float64), [p[j] for p in probs], rtol=1e-6)
