"""Find secrets in texts, scanning each distinct text once for each version of a rule.

Every text is a blob, addressed by the SHA-256 of its UTF-8 bytes.  A ledger table records which blobs have been
scanned under which rule versions and what was found.  A run scans only the pairs that the ledger lacks, however
many paths hold the blob, and joins the findings back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.session import run_dir, shared_dir


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like.

    ``pattern`` is searched for from left to right without overlap; a match counts if ``group`` has at least
    ``shortest`` characters.  Texts with none of ``hints`` (in lower case) are not searched.  Raise ``version``
    with every change, so that known blobs are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    hints: tuple[str, ...] = ()
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, shortest=6, hints=("passw", "secret", "token", "apikey", "api_key")),
    Rule("access", r"AKIA[A-Z0-9]+", shortest=20, hints=("akia",)),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?",
         hints=("private key",)),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", hints=("eyj",)),
)
SPAN = "struct<start:long,rank:int,kind:string,end:long>"
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"


def find_spans(text: str, rules: Sequence[Rule] = RULES) -> list[tuple[int, int, str, int]]:
    """(start, rule's place, kind, end) of every secret, in code points, sorted."""
    lower = text.lower()
    found = []
    for rank, rule in enumerate(rules):
        if rule.hints and not any(h in lower for h in rule.hints):
            continue
        for m in re.finditer(rule.pattern, text):
            if len(m[rule.group]) >= rule.shortest:
                found.append((m.start(), rank, rule.kind, m.end()))
    return sorted(found)


def _scanner(rules: Sequence[Rule]):
    """A function for ``mapInArrow``: ledger rows for texts and the rules they still need."""
    kind = pa.list_(pa.struct([("start", pa.int64()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            todo = batch.column("todo").to_pylist()
            spans = []
            for text, names in zip(batch.column("text"), todo, strict=True):
                found = find_spans(text.as_py(), [r if r.name in names else Rule(r.kind, "(?!)") for r in rules])
                spans.append([dict(zip(("start", "rank", "kind", "end"), s, strict=True)) for s in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), pa.array(todo, pa.list_(pa.string())), pa.array(spans, kind)],
                ["blob", "rules", "spans"])

    return scan


def address(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``path`` (the row's key) and ``blob`` (the address of its text; a null text is an empty one)."""
    return docs.select(F.col(key).alias("path"), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("blob"))


def unseen(addressed: DataFrame, ledger: DataFrame | None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Blobs with rule versions that the ledger lacks: ``blob``, one ``path`` that holds it, ``todo``."""
    every = F.array(*[F.lit(r.name) for r in rules])
    blobs = addressed.groupBy("blob").agg(F.min("path").alias("path"))
    if ledger is None:
        return blobs.withColumn("todo", every)
    known = ledger.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
    return (blobs.join(known, "blob", "left")
            .withColumn("todo", F.array_except(every, F.coalesce("known", F.array().cast("array<string>"))))
            .where(F.size("todo") > 0).drop("known"))


def scan_unseen(docs: DataFrame, addressed: DataFrame, ledger: DataFrame | None = None,
                rules: Sequence[Rule] = RULES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """New ledger rows: each unseen pair of blob and rule version scanned once.  Append them to the ledger."""
    texts = (docs.select(F.col(key).alias("path"), F.coalesce(F.col(text), F.lit("")).alias("text"))
             .withColumn("blob", F.sha2("text", 256)))
    todo = unseen(addressed, ledger, rules).select(F.col("blob").alias("b"), F.col("path").alias("p"), "todo")
    once = texts.join(todo, (F.col("blob") == F.col("b")) & F.col("path").eqNullSafe(F.col("p")))
    return (once.select("blob", "text", "todo").mapInArrow(_scanner(rules), LEDGER)
            .dropDuplicates(["blob"]))


def findings(addressed: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every path with the spans found in its blob under the current rule versions, by start and rule order."""
    current = F.array(*[F.lit(r.name) for r in rules])
    kinds = {r.kind: r.name for r in rules}
    names = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    valid = F.filter("spans", lambda s: F.array_contains("rules", F.element_at(names, s["kind"])))
    held = (ledger.where(F.arrays_overlap("rules", current) & (F.size("spans") > 0)).select("blob", valid.alias("s"))
            .groupBy("blob").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("s")))).alias("spans"))
            .checkpoint())
    return (addressed.join(held, "blob", "left")
            .withColumn("spans", F.coalesce("spans", F.array().cast(f"array<{SPAN}>"))))


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text", ledger_path: str | None = None,
         rules: Sequence[Rule] = RULES) -> DataFrame:
    """``path``, ``blob`` and ``spans`` for every row of ``docs``, with the ledger at ``ledger_path`` kept up to date.

    Without a path the ledger is a new one in the session's shared folder.  Null texts are scanned as empty; rows
    with a repeated key keep their own text's findings; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    addressed = address(docs, key, text).checkpoint()
    ledger = None
    if ledger_path is not None:
        spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger_path)  # starts a ledger that isn't there yet
        ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    path = ledger_path or run_dir(spark, "secret-ledger")
    scan_unseen(docs, addressed, ledger, rules, key, text).write.mode("append").parquet(path)
    return findings(addressed, spark.read.schema(LEDGER).parquet(path), rules)


def _listing(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secret_digest(docs: DataFrame, base: Sequence[str] = ("assign", "access", "hex")) -> DataFrame:
    """Per document: how many secrets of each base kind, a digest of those spans, and all spans as text."""
    found = scan(docs)
    basic = F.filter("spans", lambda s: s["kind"].isin(*base))
    return found.select(
        F.col("path").alias("doc_id"),
        *[_count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(_listing(basic), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans"))


def _redacted(text: str, spans: list[dict]) -> str:
    at, parts = 0, []
    for s in spans:
        if s["start"] >= at:
            parts += [text[at:s["start"]], f"[{s['kind']}]"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


def _redactor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text.as_py() if spans is None else _redacted(text.as_py(), spans)
                 for text, spans in zip(batch.column("text"), batch.column("_spans").to_pylist(), strict=True)]
        yield batch.drop_columns(["text", "_spans"]).append_column("text", pa.array(texts, pa.string()))


def redact(docs: DataFrame) -> DataFrame:
    """The documents with every secret replaced by its kind in brackets and ``n_chars`` counted anew; all rows stay."""
    found = (scan(docs).where(F.size("spans") > 0)
             .select(F.col("blob").alias("_blob"), F.col("spans").alias("_spans")).distinct().checkpoint())
    rest = [f for f in docs.schema if f.name != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest), "text string"])
    rows = (docs.withColumn("_blob", F.sha2(F.coalesce("text", F.lit("")), 256)).join(found, "_blob", "left")
            .select(*[f.name for f in rest], "text", "_spans").mapInArrow(_redactor, schema))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rows.select(docs.columns)
