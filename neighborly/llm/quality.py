"""Quality and toxicity of documents from their text and from where they come.

A classifier reads each whole text and gives its evidence: the log-odds that
it is poor, and that it is toxic.  One document alone is often unclear, and
then the site it comes from helps.  Sites form a hierarchy: all documents, the
hosts, and the paths below each host.  The rate of a host is estimated from
its documents' evidence and shrunk towards the global rate; the rate of a path
is shrunk towards its host's.  The fewer documents a site has, and the less
sites differ in general, the stronger the pull (empirical Bayes).  The
posterior of a document joins its own evidence with the rate of its path.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType
from xxhash import xxh32_intdigest

from neighborly.llm.frames import free_name, stored

SAMPLE_ROWS = 20_000  # labelled documents that the classifier is fitted on
BUCKETS = 1 << 20  # of word hashes
KEPT_WORDS = 300  # most telling words per target
TARGETS = ("poor", "toxic")
RATE_FLOOR = 1e-3

UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~!"
BREAKS = bytes.maketrans(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", b" " * 32)
# Style measures are cut into ranges at these values.
CUTS = np.array([0.0, 0.004, 0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.5])
STYLES = 5
STYLE_FEATURES = STYLES * (len(CUTS) + 1)


def features(text: str | None) -> np.ndarray:
    """Ids of the features of a whole text: its style ranges and its words."""
    data = (text or "").encode("utf-8", "replace")
    size = max(1, len(data))
    lines = [line for line in data.split(b"\n") if line]
    measures = np.array(
        [
            1 - len(data.translate(None, UPPER)) / size,
            1 - len(data.translate(None, DIGITS)) / size,
            1 - len(data.translate(None, SYMBOLS)) / size,
            1 - len(set(lines)) / max(1, len(lines)),
            1 / (1 + data.count(b" ") + data.count(b"\n")),
        ]
    )
    styles = np.searchsorted(CUTS, measures) + np.arange(STYLES) * (len(CUTS) + 1)
    found = set(data.lower().translate(BREAKS).split())
    hashes = np.fromiter(map(xxh32_intdigest, found), np.int64, len(found)) % BUCKETS
    return np.concatenate([styles, np.unique(hashes) + STYLE_FEATURES])


@dataclass
class TextEvidence:
    """Weights of the features for each target, and the targets' base log-odds."""

    weights: dict[int, tuple[float, float]] = field(default_factory=dict)
    base: tuple[float, float] = (-3.0, -3.0)

    def table(self) -> np.ndarray:
        full = np.zeros((STYLE_FEATURES + BUCKETS, len(TARGETS)), np.float32)
        for number, pair in self.weights.items():
            full[number] = pair
        return full


def _fit_one(rows: list[np.ndarray], target: np.ndarray) -> tuple[dict[int, float], float]:
    """Ridge logistic regression on the features that tell most about ``target``."""
    at = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    ids = np.concatenate(rows)
    size = STYLE_FEATURES + BUCKETS
    seen = np.bincount(ids, minlength=size).astype(float)
    hits = np.bincount(ids, weights=target[at], minlength=size)
    rate = target.mean()
    score = (hits - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    score[:STYLE_FEATURES] = np.where(seen[:STYLE_FEATURES] > 0, np.inf, 0)
    score[seen < 3] = 0
    chosen = np.argsort(-np.abs(score), kind="stable")[: STYLE_FEATURES + KEPT_WORDS]
    chosen = np.sort(chosen[np.abs(score[chosen]) > 3.5])
    place = np.full(size, -1)
    place[chosen] = np.arange(len(chosen))
    x = np.zeros((len(rows), len(chosen) + 1))
    x[:, -1] = 1
    inside = place[ids] >= 0
    x[at[inside], place[ids][inside]] = 1
    ridge = np.full(x.shape[1], 1.0)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    w[-1] = np.log(rate / (1 - rate))
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(
            (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w
        )
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-4:
            break
    return dict(zip(chosen.tolist(), w[:-1].tolist(), strict=True)), float(w[-1])


def fit_evidence(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> TextEvidence:
    """Fit the text classifier on at most ``sample_rows`` labelled documents.

    ``labels`` has doc_id, quality (0 is poor) and toxic (1 is toxic); several
    labels of one document count as the worst of them.  The sample is chosen
    by a hash of doc_id, so it is the same in every run.  Without labels of
    both kinds a target keeps a low base rate and no weights.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )

    def rows_of(batches):
        for batch in batches:
            yield pd.DataFrame(
                {
                    "poor": (batch["quality"] == 0).astype(float),
                    "toxic": (batch["toxic"] == 1).astype(float),
                    "features": [features(text).astype(np.int32) for text in batch["text"]],
                }
            )

    # The sample has a fixed bound, so it can be sent to every executor and
    # its features fit the driver.
    found = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "quality", "toxic")
        .mapInPandas(rows_of, "poor double, toxic double, features array<int>")
        .limit(2 * sample_rows)
        .toArrow()
    )
    rows = [row.values.to_numpy() for row in found["features"]]
    fitted, base = [], []
    for target in TARGETS:
        values = found[target].to_numpy()
        if len(values) and 0 < values.sum() < len(values):
            weights, start = _fit_one(rows, values)
        else:
            weights, start = {}, -3.0
        fitted.append(weights)
        base.append(start)
    return TextEvidence(
        {number: tuple(w.get(number, 0.0) for w in fitted) for number in sorted(set().union(*fitted))}, tuple(base)
    )


def with_evidence(docs: DataFrame, model: TextEvidence, column: str) -> DataFrame:
    """Add a struct of each target's log-odds from the whole text."""
    tables: list[np.ndarray] = []

    @F.pandas_udf(StructType([StructField(target, DoubleType()) for target in TARGETS]))
    def evidence(texts: pd.Series) -> pd.DataFrame:
        if not tables:
            tables.append(model.table())
        sums = [tables[0][features(text)].sum(axis=0, dtype=float) for text in texts]
        return pd.DataFrame(np.reshape(sums, (-1, len(TARGETS))) + np.array(model.base), columns=list(TARGETS))

    return docs.withColumn(column, evidence(F.col("text")))


def _chance(log_odds):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), log_odds))))


def _log_odds(chance):
    held = F.greatest(F.lit(RATE_FLOOR), F.least(F.lit(1 - RATE_FLOOR), chance))
    return F.log(held / (F.lit(1.0) - held))


def _pull(groups: DataFrame, own: str, size: str, above: str) -> float:
    """Documents' worth of the prior, from how much group rates really differ.

    Method of moments for beta-distributed rates: groups that differ no more
    than chance explains get a strong prior.
    """
    w = F.col(size).cast("double")
    found = groups.agg(
        F.sum(w * F.pow(F.col(own) - F.col(above), 2)).alias("spread"),
        F.sum(F.col(above) * (1 - F.col(above))).alias("noise"),
        F.sum(w * F.col(above) * (1 - F.col(above))).alias("scale"),
    ).first()
    if not found["scale"] or found["spread"] is None:
        return 1000.0
    share = (found["spread"] - found["noise"]) / found["scale"]
    return float(min(1000.0, max(2.0, 1 / share - 1))) if share > 0 else 1000.0


def site_rates(scored: DataFrame, host: str, path: str) -> tuple[DataFrame, dict[str, float]]:
    """Posterior rate of each target for each (host, path), and the global rates.

    ``scored`` has the sites and a column ``chance`` with each target's chance
    from the text alone.  Sums per path are taken first and those per host
    from them, so a host with most of all rows is no burden.
    """
    paths = stored(
        scored.groupBy(host, path).agg(
            F.count(F.lit(1)).alias("n"), *(F.sum(f"chance.{t}").alias(f"sum_{t}") for t in TARGETS)
        ),
        "site-sums",
    )
    total = paths.agg(F.sum("n").alias("n"), *(F.sum(f"sum_{t}").alias(t) for t in TARGETS)).first()
    rates = {t: (total[t] / total["n"] if total["n"] else 0.05) for t in TARGETS}
    hosts = paths.groupBy(host).agg(
        F.sum("n").alias("host_n"), *(F.sum(f"sum_{t}").alias(f"host_{t}") for t in TARGETS)
    )
    for t in TARGETS:
        hosts = hosts.withColumn("own", F.col(f"host_{t}") / F.col("host_n")).withColumn("above", F.lit(rates[t]))
        pull = _pull(hosts, "own", "host_n", "above")
        hosts = hosts.withColumn(f"host_{t}", (F.col(f"host_{t}") + pull * rates[t]) / (F.col("host_n") + pull))
    both = paths.withColumnRenamed(host, "site_host").join(
        hosts.drop("own", "above"), F.col("site_host").eqNullSafe(F.col(host))
    )
    for t in TARGETS:
        both = both.withColumn("own", F.col(f"sum_{t}") / F.col("n"))
        pull = _pull(both, "own", "n", f"host_{t}")
        both = both.withColumn(f"site_{t}", (F.col(f"sum_{t}") + pull * F.col(f"host_{t}")) / (F.col("n") + pull))
    return both.select(
        "site_host", F.col(path).alias("site_path"), *(f"host_{t}" for t in TARGETS), *(f"site_{t}" for t in TARGETS)
    ), rates


def judge(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``docs`` with a struct ``verdict`` of posterior chances and the decision.

    ``verdict`` has poor, toxic, site_poor, site_toxic (doubles) and keep: a
    document is rejected when it is more likely poor than not, or more likely
    toxic than not.  Every input row returns once.  A null text is judged as
    an empty one, null sites form a site of their own, and an existing column
    named ``verdict`` is replaced.
    """
    docs = docs.drop("verdict")
    model = fit_evidence(docs, labels)
    seen, host_key, path_key = free_name(docs, "evidence"), free_name(docs, "site_host"), free_name(docs, "site_path")
    scored = with_evidence(docs, model, seen)
    chances = scored.select(
        F.col(host).alias("host"),
        F.col(path).alias("path"),
        F.struct(*(_chance(F.col(f"{seen}.{t}")).alias(t) for t in TARGETS)).alias("chance"),
    )
    sites, rates = site_rates(chances, "host", "path")
    sites = sites.select(
        F.col("site_host").alias(host_key),
        F.col("site_path").alias(path_key),
        *(F.col(f"site_{t}").alias(free_name(docs, f"site_{t}")) for t in TARGETS),
    )
    posterior = {}
    for t in TARGETS:
        prior = _log_odds(F.col(free_name(docs, f"site_{t}"))) - _log_odds(F.lit(rates[t]))
        posterior[t] = _chance(F.col(f"{seen}.{t}") + prior)
    joined = scored.join(
        sites, F.col(host).eqNullSafe(F.col(host_key)) & F.col(path).eqNullSafe(F.col(path_key)), "left"
    )
    return joined.select(
        *(F.col(f"`{name}`") for name in docs.columns),
        F.struct(
            *(posterior[t].alias(t) for t in TARGETS),
            *(F.col(free_name(docs, f"site_{t}")).alias(f"site_{t}") for t in TARGETS),
            ((posterior["poor"] <= 0.5) & (posterior["toxic"] <= 0.5)).alias("keep"),
        ).alias("verdict"),
    )
