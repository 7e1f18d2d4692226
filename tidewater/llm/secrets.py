"""Secret scan: candidates by pattern, false positives removed by a random forest.

Candidates are long runs of letters, digits and a few marks that hold a digit, and whatever a word such as
"password" is set to with ``=`` or ``:``, of any length and with any characters.  A random forest,
trained on labelled findings, looks at each one's length, how likely its characters follow each other in ordinary
text, how much of it frequent words cover, the path or source it lies in and the words beside it.  Frequent words
and transitions are counted over all documents.

Only built-in functions and Spark's own forest run; text never leaves the JVM.

Defined results for odd input: null and empty texts have no candidates; a null path counts as empty; a
text that holds a candidate twice gives two findings; rows that repeat an id give their findings once each;
with no labelled finding of either kind all candidates are reported with a null score; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.shared import staged

#: Words beside a value that often announce a secret.
ANNOUNCING = ("api", "apikey", "auth", "bearer", "credential", "key", "passwd", "password", "private", "pwd", "secret", "token")
#: Characters of the names that values are set to.
_NAME = r"[\w\-./+]"
_SET = r"[\"']?\s*+(?::?=>?|:)\s*+"
#: A whole name that holds an announcing word, and what it is set to: up to the closing quote, or without quotes up to
#: white space.  Names start only where no name character stands before, and the possessive quantifiers never give
#: back, so the scan is linear however long names and gaps are.
_ANNOUNCED = (rf"(?<!{_NAME})(?={_NAME}++[\"']?\s*+[=:])(?i:(?={_NAME}*?(?:{'|'.join(ANNOUNCING)}))){_NAME}++{_SET}"
              r"(?:\"[^\"\r\n]++|'[^'\r\n]++|[^\s\"'=:]\S*(?<![,;]))")
#: A whole run of 16 or more characters with a digit.
_LONG_RUN = r"(?<![A-Za-z0-9/+_\-])(?=[A-Za-z/+_\-]*+[0-9])[A-Za-z0-9/+_\-]{16,}+"
_CANDIDATE = f"{_ANNOUNCED}|{_LONG_RUN}"
_NAME_AND_MARK = rf"^({_NAME}++)({_SET}[\"']?)"
_WORD_BEFORE = r"(?<![\p{L}_])([\p{L}_]++)([\s=:\"']++)\z"
_WORD_AFTER = r"^[\s\"',;.]++(\p{L}++)"
#: Characters whose transitions are learned.
_ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789"

FEATURES = ("length", "digits", "upper", "lower", "changes", "distinct", "words", "transitions", "assigned", "announced", "path_depth", "path_code", "next_length")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """``doc_id, number, candidate, before, mark, after, path``: one row per candidate."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.col(text_col).alias("text"),
                       F.regexp_extract_all(F.col(text_col), F.lit(_CANDIDATE), F.lit(0)).alias("found")).where(F.size("found") > 0)
    # beside each candidate lies the text up to the next one on either side
    pieces = F.split("text", _CANDIDATE)
    beside = F.arrays_zip(F.col("found"), F.slice(pieces, 1, F.size("found")).alias("left"), F.slice(pieces, 2, F.size("found")).alias("right"))
    rows = rows.select("doc_id", "path", F.posexplode(beside).alias("number", "at")).select("doc_id", "path", "number", "at.*")
    name, mark = (F.regexp_extract("found", _NAME_AND_MARK, k) for k in (1, 2))
    rows = rows.withColumns({"name": name, "set": mark})
    pick = lambda own, k: F.when(F.col("set") != "", F.col(own)).otherwise(F.regexp_extract("left", _WORD_BEFORE, k))
    return rows.select("doc_id", "number", F.when(F.col("set") != "", F.substr("found", F.length("name") + F.length("set") + 1)).otherwise(F.col("found")).alias("candidate"),
                       F.lower(pick("name", 1)).alias("before"), pick("set", 2).alias("mark"), F.lower(F.regexp_extract("right", _WORD_AFTER, 1)).alias("after"), "path")


@dataclass
class Prose:
    """What ordinary text looks like: frequent words, and the log chance of each character after each other one."""

    words: list[str]
    transitions: list[float]


def learn_prose(docs: DataFrame, text_col: str = "text", most_words: int = 1_000) -> Prose:
    """Learn from every text the ``most_words`` most frequent words of four letters or more and all transitions."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.lower(text_col), F.lit("[a-z0-9]{2,}+"), F.lit(0))).alias("run"))
    counts = staged(runs.groupBy("run").count(), "word-counts")
    words = counts.where(F.col("run").rlike("^[a-z]{4,}$")).orderBy(F.desc("count"), "run").limit(most_words).collect()
    pairs = counts.select("count", F.explode(_pairs(F.col("run"))).alias("pair")).groupBy("pair").agg(F.sum("count").alias("count"))
    size = len(_ALPHABET)
    seen = [1.0] * size**2
    for row in pairs.collect():  # at most one row for each two characters
        seen[row["pair"]] += row["count"]
    totals = [sum(seen[k:k + size]) for k in range(0, size**2, size)]
    return Prose([row["run"] for row in words], [math.log(count / totals[k // size]) for k, count in enumerate(seen)])


def _pairs(value: Column) -> Column:
    """Numbers of a text's transitions between two characters of the alphabet."""
    place = lambda at: F.instr(F.lit(_ALPHABET), F.substr(value, at, F.lit(1))) - 1
    pairs = F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda at: F.when(
        (place(at) >= 0) & (place(at + 1) >= 0), place(at) * len(_ALPHABET) + place(at + 1)))
    return F.when(F.length(value) > 1, F.array_compact(pairs)).otherwise(F.array().cast("array<int>"))


def _left_after(column: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(column, pattern, ""))


def with_features(found: DataFrame, prose: Prose) -> DataFrame:
    """Add the forest's ``features`` to candidates."""
    value, length = F.col("candidate"), F.length("candidate").cast("double")
    share = lambda pattern: 1 - _left_after(value, pattern) / length
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Z]+", "A"), "[a-z]+", "a"), "[^0Aa]+", "-")
    any_of = "|".join(ANNOUNCING)
    covered = 1 - _left_after(F.lower(value), "|".join(sorted(prose.words, key=len, reverse=True))) / length if prose.words else F.lit(0.0)
    pairs = _pairs(F.lower(value))
    likely = F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(F.lit(prose.transitions), pair)) / F.greatest(F.size(pairs), F.lit(1))
    columns = {
        "length": length, "digits": share("[0-9]"), "upper": share("[A-Z]"), "lower": share("[a-z]"),
        "changes": F.length(kinds) / length, "distinct": F.size(F.array_distinct(F.split(value, ""))) / length,
        "words": covered, "transitions": likely, "assigned": F.col("mark").rlike("[=:]").cast("double"),
        "announced": F.col("before").rlike(any_of).cast("double"), "path_depth": F.length("path") - _left_after(F.col("path"), "/"),
        "path_code": F.col("path").rlike(r"\.(?:env|cfg|conf|ini|json|ya?ml|py|js|java|sh)$").cast("double"), "next_length": F.length("after"),
    }
    rows = found.withColumns({f"_{name}": column.cast("double") for name, column in columns.items()})
    rows = VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="features").transform(rows)
    return rows.drop(*(f"_{name}" for name in FEATURES))


def train(findings: DataFrame, prose: Prose, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel | None:
    """Forest from candidates with a 0/1 ``label`` (1: a real secret); None if one kind is missing."""
    rows = with_features(findings.where(F.col("label").isin(0, 1)), prose).select("features", F.col("label").cast("double").alias("label"))
    if rows.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(rows)


def judge(found: DataFrame, findings: DataFrame, prose: Prose, least: float = 0.5) -> DataFrame:
    """``doc_id, number, candidate, before, score, is_secret`` for every candidate in ``found``."""
    forest = train(findings, prose)
    if forest is None:
        return found.select("doc_id", "number", "candidate", "before", F.lit(None).cast("double").alias("score"), F.lit(True).alias("is_secret"))
    scored = forest.transform(with_features(found, prose)).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "number", "candidate", "before", "score", (F.col("score") >= least).alias("is_secret"))
