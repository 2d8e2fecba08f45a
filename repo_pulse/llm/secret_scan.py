"""Secret scan with an incremental ledger of text versions.

Every version of a document is addressed by the hash of its text. The ledger stores, per hash,
which rule versions have been applied and what they found. A scan reads only the texts whose
hash lacks a current rule version, whatever number of documents carry them, and then joins the
findings back to all documents. Ledger rows are complete on their own, so a repeated or partly
failed run never spoils them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from repo_pulse.llm.shared import materialize
from repo_pulse.sources.workspace import job_dir

SPAN = "struct<start:int,kind:int,end:int>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if their ``group`` has at least ``least`` characters.

    Raise ``version`` with every change, so that known texts are scanned again.
    """

    name: str
    pattern: str
    group: int
    least: int
    version: int = 1

    @property
    def label(self) -> str:
        return f"{self.name}:{self.version}"


# A private key from its BEGIN line through its END line. Where that is missing, the key ends with
# its header lines and encoded lines; only the last ones may be short. Possessive loops keep the
# matcher's stack flat on long keys. Line ends may be escaped, as in JSON.
_KIND = r"[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_GAP = r"(?:\s|\\[nr])++"
_LINE_END = r"(?:\r?\n|\\r\\n|\\n)"
PRIVATE_KEY = (
    rf"-----BEGIN {_KIND}(?:(?:(?!-----)[\s\S])*+-----END {_KIND}"
    rf"|(?:{_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID):[^\r\n\\]*+)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/=]{{16,}}+)++"
    rf"(?:{_LINE_END}[A-Za-z0-9+/=]++(?=\x20*+(?:[\r\n\\\"']|\z))){{0,2}}+)?+)")

RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", PRIVATE_KEY, 0, 1, version=2),
)


def text_hash(text: Column) -> Column:
    """The ``blob`` of a text; a null text counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(text: Column, rule: Rule, wanted: Column) -> Column:
    """Gaps and matches of a rule in order; null where the rule isn't wanted or never matches."""
    pattern = F.lit(rule.pattern)
    return F.when(wanted & text.rlike(rule.pattern), F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.char_length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.char_length)
        .alias("held")))


def scan_texts(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``blob, start, kind, end`` of every finding in ``texts`` (``blob, text, todo``).

    ``kind`` is the rule's place in ``rules``; positions count code points and ``end`` is
    exclusive. Only the rules whose labels ``todo`` holds are applied.
    """
    found = texts.select("blob", F.array(*[
        F.struct(F.lit(i).alias("kind"),
                 _matches(F.col("text"), rule, F.array_contains("todo", rule.label)).alias("parts"))
        for i, rule in enumerate(rules)]).alias("rules"))
    # Rows with the same text have equal parts: positions are sums, so only one of them may count.
    parts = (found.select("blob", F.inline("rules")).where("parts IS NOT NULL")
             .dropDuplicates(["blob", "kind"])
             .select("blob", "kind", F.posexplode("parts").alias("at", "part"))
             .select("blob", "kind", "at", "part.*"))
    so_far = Window.partitionBy("blob", "kind").orderBy("at")
    least = F.element_at(F.array(*[F.lit(r.least) for r in rules]), F.col("kind") + 1)
    end = F.sum(F.col("gap") + F.coalesce("size", F.lit(0))).over(so_far)
    return (parts.withColumn("end", end.cast("int")).where(F.col("held") >= least)
            .select("blob", (F.col("end") - F.col("size")).alias("start"), "kind", "end"))


def update_ledger(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the versions in ``docs`` that ``ledger`` doesn't cover yet; return ``doc_id, blob``.

    ``ledger`` is a folder that this function adds a batch to; it may not exist yet.
    """
    spark = docs.sparkSession
    paths = materialize(docs.select("doc_id", text_hash(F.col("text")).alias("blob")), "secret-paths")
    labels = F.array(*[F.lit(r.label) for r in rules])
    # One document stands for all that carry a text. Its hashed id is never null, and it spreads
    # the copies of a common text over the tasks of the join below.
    carrier = F.xxhash64("doc_id").alias("carrier")
    fresh = paths.groupBy("blob").agg(F.min(carrier).alias("carrier"))
    known = _read(spark, ledger)
    if known is None:
        fresh = fresh.withColumn("todo", labels)
    else:
        done = known.groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("done"))
        fresh = fresh.join(done, "blob", "left").withColumn(
            "todo", F.array_except(labels, F.coalesce("done", F.array()))).drop("done")
        fresh = fresh.where(F.size("todo") > 0)
    fresh = materialize(fresh, "secret-fresh")
    texts = docs.select(text_hash(F.col("text")).alias("blob"), carrier,
                        F.coalesce("text", F.lit("")).alias("text")).join(fresh, ["blob", "carrier"])
    spans = scan_texts(texts, rules).groupBy("blob").agg(
        F.sort_array(F.collect_set(F.struct("start", "kind", "end"))).alias("spans"))
    batch = fresh.join(spans, "blob", "left").select(
        "blob", F.col("todo").alias("rules"),
        F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))
    batch.write.mode("append").parquet(ledger)
    return paths


def _read(spark, ledger: str) -> DataFrame | None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(ledger)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = f"blob string, rules array<string>, spans array<{SPAN}>"
    return spark.read.schema(schema).parquet(ledger) if store.exists(path) else None


def find_secrets(docs: DataFrame, ledger: str | None = None,
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, blob, spans`` for every row of ``docs``: the secrets in its whole text.

    ``spans`` holds ``start, kind, end`` by start, then rule; it is empty for a clean, null or
    empty text. Without ``ledger`` the scan starts a new one. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    ledger = ledger or job_dir(docs.sparkSession, "secret-ledger")
    paths = update_ledger(docs, ledger, rules)
    current = [r.label for r in rules]
    found = _read(docs.sparkSession, ledger).where(F.size("spans") > 0).select(
        "blob", "rules", F.explode("spans").alias("span")).select(
        "blob", "span", F.element_at(F.array(*map(F.lit, current)), F.col("span.kind") + 1)
        .alias("label")).join(paths.select("blob").distinct(), "blob", "left_semi")
    spans = materialize(found.groupBy("blob").agg(
        F.sort_array(F.collect_set("span")).alias("spans")), "secret-findings")
    return paths.join(spans, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def span_text(spans: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(r.name) for r in rules])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; spans that overlap are replaced as one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        marked = F.when((span["start"] >= state["at"]) | (state["at"] == 0),
                        F.concat(state["done"], gap, F.lit(mark))).otherwise(state["done"])
        return F.struct(marked.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    return F.aggregate(spans, start, cut, lambda s: F.concat(
        s["done"], F.substring(text, s["at"] + 1, F.char_length(text))))
