"""Toxic documents by weak supervision: lexicons and patterns vote, a label model weighs them.

Terms are an English seed list and those words and word beginnings of the
labelled sample that stand almost only in toxic documents. They are dealt to
voters, each of which says "toxic" when one of its terms occurs. Pattern voters
look for insults aimed at the reader and for insults spelt to evade lists. A generative
model of the votes estimates, by expectation maximisation, how often each voter
speaks up on toxic and on other documents, and how far voters repeat each
other within a class; correlated voters count less. Its posterior, updated by
the labels known for the same votes, is the label on which a linear classifier
is then trained.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, written
from .labelled import fit_logistic, in_fold, labelled_sample

#: Insults that are taken for toxic without any label.
SEED_TERMS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
#: Toxic documents a term must stand in, and their least share among all it stands in.
LEAST_TOXIC, LEAST_SHARE = 3, 0.8
#: Voters by kind of term: whole words, and word beginnings of some letters.
VOTERS = {"words": 8, "stems": 4, "roots": 4}
LETTERS = {"stems": 5, "roots": 7}
#: Signs and digits that stand in for letters.
LOOKALIKES = {"a": "a@4", "e": "e3", "i": "i1!", "o": "o0", "s": "s5$", "t": "t7"}
ROUNDS = 50
PENALTY = 0.0005


def patterns() -> list[str]:
    """Regular expressions that vote: an insult said to the reader, and one with masked or parted letters."""
    said = rf"(?i)\b(?:you|ur|your)(?:'re| are)?(?: (?:an?|all|such|so|just|total|little))* (?:{'|'.join(SEED_TERMS)})"
    spelt = lambda term: r"[ ._*-]?".join(f"[{LOOKALIKES.get(letter, letter)}]" for letter in term)
    plain = rf"(?!{'|'.join(SEED_TERMS)})"
    return [said, rf"(?i)\b{plain}(?:{'|'.join(map(spelt, SEED_TERMS))})\b"]


def with_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with its text replaced by its distinct lower-case ``words``, their beginnings, and pattern votes."""
    text = F.coalesce("text", F.lit(""))
    docs = docs.withColumns({
        "words": F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+")),
        "patterns": F.array(*[text.rlike(pattern).cast("int") for pattern in patterns()])})
    starts = lambda letters: F.array_distinct(F.transform("words", lambda word: F.substring(word, 1, letters)))
    return docs.withColumns({kind: starts(letters) for kind, letters in LETTERS.items()}).drop("text")


def telling_terms(sample: DataFrame, kind: str) -> list[str]:
    """All terms that stand almost only in toxic documents; the sample's size bounds their number."""
    counts = sample.select("label", F.explode(kind).alias("term")).where("term <> ''").groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("documents"))
    kept = counts.where((F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") >= LEAST_SHARE * F.col("documents")))
    return [row["term"] for row in kept.orderBy(F.desc("toxic"), "term").collect()]


def posterior(votes: np.ndarray, counts: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Probability that the documents of each vote pattern are toxic, by the generative label model."""
    toxic = start
    for _ in range(ROUNDS):
        prior, odds, echo = 0.0, 0.0, 0.0
        for weight, sign in ((counts * toxic, 1), (counts * (1 - toxic), -1)):
            rate = (weight @ votes + 0.1) / (weight.sum() + 1)
            apart = votes - rate
            spread = np.sqrt(rate * (1 - rate))
            shared = (apart * weight[:, None]).T @ apart / (weight.sum() + 1) / np.outer(spread, spread)
            np.fill_diagonal(shared, 0)
            echo = echo + np.clip(shared, 0, 1).sum(0) / 2
            odds = odds + sign * (votes * np.log(rate) + (1 - votes) * np.log(1 - rate))
            prior += sign * np.log(weight.sum() + 1)
        toxic = 1 / (1 + np.exp(-np.clip(prior + odds @ (1 / (1 + echo)), -30, 30)))
    return toxic


class Voters:
    """Lexicons, each counting its distinct terms in a text, followed by the patterns."""

    def __init__(self, terms: dict[str, list[str]]):
        self.terms = terms
        dealt = [(kind, found[i::VOTERS[kind]]) for kind, found in terms.items() for i in range(VOTERS[kind])]
        self.lexicons = [(kind, part) for kind, part in dealt if part]
        self.count = len(self.lexicons) + len(patterns())

    def hits(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``hits``, one count per voter, in place of the columns of ``with_terms``."""
        among = lambda kind, terms: F.filter(kind, lambda term: term.isin(terms))
        # Long lists meet the text once; voters then look at the few terms found.
        docs = docs.withColumns({kind: among(kind, terms) for kind, terms in self.terms.items() if terms})
        counts = F.array(*[F.size(among(kind, terms)) for kind, terms in self.lexicons])
        return docs.withColumn("hits", F.concat(counts, "patterns")).drop("patterns", *VOTERS)


def learn_toxicity(sample: DataFrame) -> tuple[Voters, Column]:
    """Voters, and the probability of toxicity as an expression over their ``hits``, from ``sample(text, label)``.

    Nothing can be learnt from a sample without both labels. Then the seed terms
    decide alone: one of them makes a text as likely toxic as not, each further
    one halves the doubt.
    """
    sample = written(with_terms(sample), "terms")
    if sample.select("label").distinct().count() < 2:
        voters = Voters({"words": list(SEED_TERMS)})
        found = F.aggregate(F.slice("hits", 1, len(voters.lexicons)), F.lit(0), lambda total, n: total + n)
        return voters, 1 - F.pow(F.lit(0.5), found)
    terms = {kind: telling_terms(sample, kind) for kind in VOTERS}
    voters = Voters(terms | {"words": list(dict.fromkeys([*SEED_TERMS, *terms["words"]]))})
    votes = F.transform("hits", lambda n: (n > 0).cast("int"))
    rows = written(voters.hits(sample).withColumn("votes", votes), "votes")
    # At most one row per combination of votes comes to the driver.
    seen = rows.groupBy("votes").agg(F.count("*").alias("n"), F.avg("label").alias("toxic")).orderBy("votes").collect()
    counts, known = np.array([p["n"] for p in seen], float), np.array([p["toxic"] for p in seen])
    toxic = posterior(np.array([p["votes"] for p in seen], float), counts, known)
    # The model's posterior is the prior, worth one document, of the labels seen with each combination.
    toxic = (counts * known + toxic) / (counts + 1)
    found = rows.sparkSession.createDataFrame(
        [(p["votes"], float(t)) for p, t in zip(seen, toxic)], "votes array<int>, toxic double")
    both = F.array(F.struct(F.lit(1.0).alias("label"), F.col("toxic").alias("weight")),
                   F.struct(F.lit(0.0).alias("label"), (1 - F.col("toxic")).alias("weight")))
    soft = rows.join(found, "votes").select("hits", F.explode(both).alias("as")).select("hits", "as.*")
    return voters, fit_logistic(soft, [F.col("hits")[i] for i in range(voters.count)], PENALTY, 0.0)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """``docs(doc_id, text, ...)`` as ``(doc, score)``: each row as a struct, and how likely it is toxic.

    Null and empty texts hold no term and get the score of a text without
    hits. Null labels teach nothing; without labels of both kinds the seed
    terms are all that is known, and texts without one score zero.
    """
    voters, score = learn_toxicity(labelled_sample(docs, labels, "toxic", held_out))
    return voters.hits(with_terms(docs.select(F.struct("*").alias("doc"), "text"))).select("doc", score.alias("score"))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels."""
    held_out = in_fold(4, 2)
    docs = read(spark, path, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, read(spark, path, "labels"), held_out).select("doc.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
