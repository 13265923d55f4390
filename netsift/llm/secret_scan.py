"""Detect credentials in text and filter out false positives with a random forest. Uses built-in expressions only.

High-recall patterns extract candidate values. MLlib fits the forest on labelled findings, with features for length,
character transitions, dictionary coverage, path and context words. The trees are then evaluated as one SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsift.llm.ensembles import Tree, extract_nested_trees, prepare_training_data
from netsift.llm.text import null_to_empty
from netsift.runtime import repartition_small_input

# Match private keys, JWTs, long opaque tokens, URL passwords and assigned values. The last two include a prefix.
_ASSIGNMENT_PREFIX = r"""[=:][ \t]{0,4}+["']?"""
_CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        r"(?<![\w+/-])(?:eyJ[\w-]++\.[\w-]++\.[\w-]++"
        r"""|(?=[\w+/-]{16})[A-Za-z_+/-]*+[0-9][\w+/-]*+(?:={1,2}+(?![\w"']))?)""",
        r""":[^\s:/@"']{6,}+(?=@)""",
        _ASSIGNMENT_PREFIX + r"""(?!\w{0,12}:?//|-----BEGIN)[^\s"',;&]{6,}+""",
    ]
)
_CONTEXT_CHARACTERS = 48

# Words common in identifiers and placeholders; values made of them are rarely random secrets.
DICTIONARY = (
    "access account admin application auth base build cache change client code config connection content core data "
    "default demo development dummy environ error event example fake false file form handler here host image index "
    "info insert internal item key list local login main manager message model module name none null number object "
    "option page pass password path placeholder private process product project public read redacted release replace "
    "report request required response sample secret server service session setting source state string system table "
    "test text time todo token true type undefined update user util value version view word write your"
).split()

_KNOWN_PREFIX = (
    r"^(?:AKIA|ASIA|AIza|gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|eyJ|-----BEGIN)"
)
_TRANSITIONS = (
    r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
    r"[a-z](?=[A-Z])",
    r"[A-Za-z0-9](?=[^A-Za-z0-9])",
    r"(?i)[aeiou](?=[b-df-hj-np-tv-z])",
    r"(.)(?=\1)",
)
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[0-9A-Fa-f]", r"[<>{}()\[\]*]", "[./]", "-")
_PATH_PATTERNS = (
    r"test|spec|mock|fixture|example|sample|docs?/|readme",
    r"\.env|conf|settings|secret|credential|deploy|\.ya?ml|\.ini|\.pem",
    r"lock|\.sum|vendor|node_modules|\.min\.|\.svg",
)
_SECRET_WORDS = (
    "secret|token|passw|pwd|credential|bearer|auth|api.?key|access.?key|private.?key"
)
_NON_SECRET_WORDS = r"(?<![a-z])(?:sha[0-9]*|md5|hash|digest|checksum|commit|etag|uuid|id|version|example)(?![a-z])"


def find_secret_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``path``, ``start``, ``end``, ``value``, ``before`` and ``after``.

    ``before`` and ``after`` hold the surrounding text. Offsets are zero-based code points, end exclusive. Null and
    empty texts have no candidates, duplicate rows are reported once, and ids and paths may be null. Only the
    candidates and their context are shuffled.
    """
    matching_docs = (
        repartition_small_input(docs)
        .select("doc_id", F.col(path_col).alias("path"), "text")
        .where(F.col("text").rlike(_CANDIDATE_PATTERN))
    )
    split_docs = matching_docs.select(
        "doc_id",
        "path",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0).alias("match"),
        F.split("text", _CANDIDATE_PATTERN).alias("gap"),
    )
    key_cols = ["doc_id", "path", "text_hash"]
    segments = split_docs.select(
        *key_cols, F.posexplode(F.arrays_zip("gap", "match")).alias("no", "part")
    ).select(
        *key_cols,
        "no",
        "part.match",
        F.length("part.gap").alias("gap_length"),
        F.left("part.gap", F.lit(_CONTEXT_CHARACTERS)).alias("gap_head"),
        F.right("part.gap", F.lit(_CONTEXT_CHARACTERS)).alias("gap_tail"),
    )
    doc_window = Window.partitionBy(*key_cols).orderBy("no")
    value = F.regexp_replace("match", f"^{_ASSIGNMENT_PREFIX}", "")
    end = F.sum(F.col("gap_length") + F.length("match")).over(doc_window)
    before = F.concat_ws(
        "",
        F.lag("match").over(doc_window),
        "gap_tail",
        F.regexp_extract("match", f"^{_ASSIGNMENT_PREFIX}", 0),
    )
    candidates = segments.distinct().select(
        "doc_id",
        "path",
        (end - F.length(value)).alias("start"),
        end.alias("end"),
        value.alias("value"),
        F.right(before, F.lit(_CONTEXT_CHARACTERS)).alias("before"),
        F.lead("gap_head").over(doc_window).alias("after"),
    )
    return candidates.where(F.isnotnull("value"))


def extract_candidate_features(dictionary: Sequence[str]) -> Column:
    """Build the feature array from ``value``, ``before``, ``after`` and ``path``, treating nulls as empty."""
    value = null_to_empty("value")
    before, after, path = (
        F.lower(null_to_empty(name)) for name in ("before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "|".join(
        rf"\Q{word.lower()}\E" for word in sorted(dictionary, key=len, reverse=True)
    )
    features = [
        length,
        *[
            F.regexp_count(value, F.lit(pattern)) / length
            for pattern in (*_TRANSITIONS, *_CHARACTER_CLASSES)
        ],
        F.size(F.array_distinct(F.split(value, ""))),
        1 - F.length(F.regexp_replace(F.lower(value), dictionary_pattern, "")) / length,
        value.rlike(_KNOWN_PREFIX),
        *[path.rlike(pattern) for pattern in _PATH_PATTERNS],
        before.rlike(rf"(?:{_SECRET_WORDS})\w*\W*$")
        | before.rlike(r"://[^\s/]*:$") & after.startswith("@"),
        before.rlike(rf"{_NON_SECRET_WORDS}\W*$"),
        before.rlike(f"{_ASSIGNMENT_PREFIX}$"),
        *[
            context.rlike(pattern)
            for context in (before, after)
            for pattern in (_SECRET_WORDS, _NON_SECRET_WORDS)
        ],
    ]
    return F.array(*[feature.cast("double") for feature in features])


@dataclass(frozen=True)
class SecretClassifier:
    """A random forest whose leaves hold the fraction of true secrets, with the dictionary used for its features."""

    trees: Sequence[Tree]
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = tuple(DICTIONARY),
        n_trees: int = 40,
        max_depth: int = 10,
        seed: int = 42,
    ) -> "SecretClassifier":
        """Train on all labelled rows of :func:`find_secret_candidates`: those with a non-null boolean ``is_secret``."""
        train_df = prepare_training_data(
            findings.where(F.isnotnull("is_secret")),
            extract_candidate_features(dictionary),
            F.col("is_secret"),
        )
        if train_df.isEmpty():
            raise ValueError("there are no labelled findings to learn from")
        model = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=seed
        ).fit(train_df)
        trees = extract_nested_trees(
            findings.sparkSession,
            model,
            lambda leaf: leaf.impurityStats[1] / sum(leaf.impurityStats),
        )
        return cls(trees, dictionary)

    def judge(self, findings: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Score the findings, setting ``probability`` (the mean over all trees) and ``is_secret``."""
        sum_sql = " + ".join(map(_tree_to_sql, self.trees))
        # Using a lambda computes the features only once and keeps the trees from bloating the generated code.
        mean_probability = F.expr(
            f"transform(array(probability), x -> ({sum_sql}) / {len(self.trees)})[0]"
        )
        scored = findings.withColumn(
            "probability", extract_candidate_features(self.dictionary)
        ).withColumn("probability", mean_probability)
        return scored.withColumn("is_secret", F.col("probability") >= threshold)

    def scan(
        self, docs: DataFrame, path_col: str = "source", threshold: float = 0.5
    ) -> DataFrame:
        """Find and score all candidates in the full texts. Filter on ``is_secret`` to drop false positives."""
        return self.judge(find_secret_candidates(docs, path_col), threshold)


def _tree_to_sql(tree: Tree) -> str:
    if isinstance(tree, float):
        return f"{tree!r}D"
    feature, threshold, left, right = tree
    return f"if(x[{feature}] <= {threshold!r}D, {_tree_to_sql(left)}, {_tree_to_sql(right)})"
