"""Document quality from weak labels.

Heuristic labellers each look at one trait of a text and vote good, bad or
nothing. They overlap and err. Expectation-maximisation estimates how often
each is right, from nothing but how the votes of all documents agree: the
corpus is reduced to the number of documents per combination of votes, at
most 3 to the power of the number of labellers. Every combination then has
a probability of being good. These soft labels train a linear scorer on
hashed word shapes and traits, which also tells apart documents that the
labellers vote on alike.

Defined cases: null and empty texts have no words and are bad, by score 0;
repeated rows are scored each; when all documents vote alike the
probability of that vote is the score; an empty table gives an empty table.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.clashes import make_room
from tabwright.llm.sampling import bounded_sample
from tabwright.storage import store

# Documents that the scorer is fitted to, at most.
FIT_ROWS = 10_000
_FEATURES = 1 << 12
_FEW = 10

# Trait: (good from, good to, bad below, bad above).
LABELLERS = {
    "symbols": (0.0, 0.055, -1.0, 0.08),
    "capitals": (0.0, 0.045, -1.0, 0.15),
    "variety": (0.55, 1.0, 0.4, 2.0),
    "word_length": (4.0, 7.2, 3.0, 8.0),
    "sentence_ends": (0.02, 0.26, 0.001, 0.5),
    "repeats": (0.0, 0.03, -1.0, 0.1),
    "bars": (0.0, 0.01, -1.0, 0.1),
}


def _traits(text: Column) -> dict[str, Column]:
    """The traits by name; words are what white space separates."""
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    letters, n = F.greatest(F.length(text), F.lit(1)), F.greatest(F.size(words), F.lit(1))
    return {
        "words": F.size(words),
        "symbols": count(r"[^\p{L}\p{N}\s]") / letters,
        "capitals": count(r"\p{Lu}") / letters,
        "variety": F.size(F.array_distinct(words)) / n,
        "word_length": F.length(text) / n,
        "sentence_ends": count("[.!?]") / n,
        "repeats": count(r"(?<!\S)(\S+)\s(?=\1(?!\S))") / n,
        "bars": count(r"\|") / n,
    }


def _vote(trait: Column, words: Column, bounds: tuple[float, float, float, float]) -> Column:
    """1 for good, -1 for bad, 0 for neither; ratios say little about a text of a few words."""
    low, high, below, above = bounds
    return F.when(words.between(1, _FEW), 0).when(trait.between(low, high), 1).when((trait < below) | (trait > above), -1).otherwise(0)


def estimate(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for each combination of votes (-1, 0, 1), by expectation-maximisation.

    It starts from documents without a bad vote as the good ones: each labeller
    knows one fault, so a faulty text has most votes for good all the same.
    """
    good = np.where((votes < 0).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        log = np.zeros((len(votes), 2))
        for side, p in enumerate((1 - good, good)):
            weight = p * counts
            log[:, side] = np.log(weight.sum() + 1)
            for v in (-1, 0, 1):
                rate = ((votes == v) * weight[:, None]).sum(axis=0) + 1
                log[:, side] += (votes == v) @ np.log(rate / (weight.sum() + 3))
        good = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))
    return good


def with_quality(docs: DataFrame, text: str = "text", rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``quality_votes`` (the labellers' probability of good) and ``quality_score``; input columns of these names are renamed."""
    docs = make_room(docs, "quality_votes", "quality_score")
    whole = F.coalesce(F.col(text), F.lit(""))
    names = list(LABELLERS)
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("quality_row")
    measured = docs.select(own, whole.alias("quality_text")).select("quality_row", "quality_text", F.struct(*[t.alias(n) for n, t in _traits(F.col("quality_text")).items()]).alias("trait"))
    voted = measured.withColumn("vote", F.concat_ws(",", *[_vote(F.col(f"trait.{n}"), F.col("trait.words"), LABELLERS[n]).cast("string") for n in names]))
    table = voted.groupBy("vote").count().toPandas()
    if table.empty:
        return docs.withColumns({"quality_votes": F.lit(None).cast("double"), "quality_score": F.lit(None).cast("double")})
    votes = np.array([[int(v) for v in vote.split(",")] for vote in table["vote"]])
    table["quality_votes"] = estimate(votes, table["count"].to_numpy(float))
    soft = F.broadcast(docs.sparkSession.createDataFrame(table[["vote", "quality_votes"]]))
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace("quality_text", r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), r"\p{N}+", "9")
    steps = [F.concat(F.lit(f"{n} "), F.round(F.log1p(F.col(f"trait.{n}") * 100) * 2).cast("string")) for n in names]
    rated = voted.withColumn("tokens", F.concat(F.array_distinct(F.split(shape, r"\s+")), F.array(*steps))).join(soft, "vote")
    sample = store(bounded_sample(rated, F.xxhash64("quality_row"), rows).select("tokens", "quality_votes").repartition(8), "quality_sample")
    sides = F.array(F.struct(F.lit(1.0).alias("label"), F.col("quality_votes").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("quality_votes")).alias("weight")))
    sample = sample.withColumn("side", F.explode(sides)).select("tokens", "side.*").filter("weight > 0.001")
    wordless = F.col("trait.words") == 0
    if sample.select("label").distinct().count() < 2:
        return rated.select("quality_row.*", "quality_votes", F.when(wordless, 0.0).otherwise(F.col("quality_votes")).alias("quality_score"))
    hashed = HashingTF(inputCol="tokens", outputCol="features", numFeatures=_FEATURES, binary=True)
    linear = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=40)
    scored = Pipeline(stages=[hashed, linear]).fit(sample).transform(rated)
    score = F.when(wordless, 0.0).otherwise(vector_to_array("probability")[1])
    return scored.select("quality_row.*", "quality_votes", score.alias("quality_score"))
