"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Each batch of changes adds one small table of signed sums: an insert counts
its document, a delete takes it away and a revised count does both.  Totals
are the sum of all committed batches, so no text is ever counted again because
others changed.  A batch has an id; committing it twice changes nothing.
"""

from __future__ import annotations

import base64
import uuid

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ("source", "lang", "tokenizer")
#: How the byte-pair vocabularies read here split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ENCODERS: dict = {}


def token_count(spark: SparkSession, text: Column | str, vocabulary: str) -> Column:
    """Number of tokens of each whole text under a ``.tiktoken`` vocabulary file; null and empty texts have none.

    The file is read here and sent to the tasks (about a megabyte), so
    executors need no copy of it.
    """
    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = spark.sparkContext.broadcast(ranks)

    def count(texts: pa.Array) -> pa.Array:
        if vocabulary not in _ENCODERS:
            _ENCODERS[vocabulary] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        encode = _ENCODERS[vocabulary].encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int64())

    return F.arrow_udf(count, "bigint")(text)


def signed_sums(changes: DataFrame) -> DataFrame:
    """Signed document and token sums of ``changes(old, new)``, by source, language and tokenizer version.

    ``old`` and ``new`` are structs of ``source, lang, tokenizer, tokens``: what
    no longer holds and what holds now.  An insert has no ``old``, a delete no
    ``new``.  Null keys are groups of their own; null token counts add 0.
    """
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    rows = changes.select(F.inline(sides)).filter("row is not null")
    return rows.groupBy(*[F.col(f"row.{k}").alias(k) for k in KEYS]).agg(
        F.sum("sign").cast("bigint").alias("documents"), F.sum(F.col("sign") * F.coalesce("row.tokens", F.lit(0))).cast("bigint").alias("tokens")
    )


def _committed(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder of each committed batch: its first finished attempt by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/*/*/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    attempts = sorted(str(f.getPath().getParent()) for f in found)
    return {a.split("/")[-2]: a for a in reversed(attempts)}


def commit_batch(spark: SparkSession, table: str, batch: str, changes: DataFrame) -> bool:
    """Add a batch of changes to the rollup in folder ``table``; false if it already holds ``batch``.

    A run that fails leaves an unfinished attempt, which readers ignore; two
    runs of one batch at the same time count once.
    """
    if f"batch-{batch}" in _committed(spark, table):
        return False
    signed_sums(changes).coalesce(1).write.parquet(f"{table}/batch-{batch}/{uuid.uuid4().hex}")
    return True


def token_totals(spark: SparkSession, table: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version over all committed batches."""
    folders = list(_committed(spark, table).values())
    schema = "source string, lang string, tokenizer string, documents bigint, tokens bigint"
    rows = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents <> 0 or tokens <> 0")
