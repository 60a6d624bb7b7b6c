"""Named jobs over a folder of input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame; jobs that write (batches,
loads, quarantine, logs) write under a fresh folder inside the session's work folder
(``spark.checkpoint.dir``).  Parameters default to the settings a feed team runs
most often and can be overridden by keyword.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedforge.functions import draws as D
from feedforge.operators import generate as G
from feedforge.operators import ingest as I
from feedforge.operators import cover, dependencies, lineage, mix, parse as P, patterns, profile as Prof, strategies as S
from feedforge.operators.lookalikes import lookalikes
from feedforge.operators.orphans import likely_descriptors
from feedforge.operators.pending import load_pending
from feedforge.operators.repair import repair_quarantine
from feedforge.plans.tables import table
from feedforge.session import new_scratch
from feedforge.sources import descriptors as Desc
from feedforge.sources import landed as L
from feedforge.sources import requests as R, versions
from feedforge.sources.batches import read_batches, select_batches

SEED = 42
CONTACT_DESCRIPTOR = "/meta/crm/feed001.dat.schema"
RUN_TS = _dt.datetime(2024, 1, 2, 3, 4, tzinfo=_dt.timezone.utc)


def _files(spark, d):
    """The parsed descriptor catalog (small, fixed-size metadata; parsed once)."""
    return Desc.load_catalog(table(spark, d, "descriptor_files"))


def _landed(spark, d):
    return table(spark, d, "landed_lines")


def _requests(spark, d):
    return table(spark, d, "run_requests")


# ------------------------------------------------------------ scalar draws


def random_string(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Ten printable characters per order key, quotes and backslashes removed."""
    h = D.cell_hash(seed, "orders", F.col("o_orderkey"), 0, "v")
    return table(spark, tables_dir, "orders").select("o_orderkey", D.string_value(h).alias("value"))


def random_double(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Two-decimal number in [0, 1] per order key, rounded half up, with its printed token."""
    h = D.cell_hash(seed, "orders", F.col("o_orderkey"), 0, "v")
    return table(spark, tables_dir, "orders").select("o_orderkey", D.double_value(h).alias("value"),
                                                     D.double_token(h).alias("token"))


def random_int(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Uniform signed 32-bit integer per order key, with its decimal token."""
    h = D.cell_hash(seed, "orders", F.col("o_orderkey"), 0, "v")
    return table(spark, tables_dir, "orders").select("o_orderkey", D.int_value(h).alias("value"),
                                                     D.int_token(h).alias("token"))


def random_null(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    """Each order's total price, or null on a fair coin that ignores the value."""
    h = D.cell_hash(seed, "orders", F.col("o_orderkey"), 0, "v")
    return table(spark, tables_dir, "orders").select("o_orderkey", D.random_null(F.col("o_totalprice"), h)
                                                     .cast("double").alias("value"))


def quote_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact row's cell code wrapped in double quotes, unescaped; null stays null."""
    return table(spark, tables_dir, "contact_history").select("cell_code", D.quote_token(F.col("cell_code"))
                                                              .alias("token"))


def delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contact rows rendered as comma-separated lines: numbers printed, strings quoted."""
    ch = table(spark, tables_dir, "contact_history")
    typed = G.typed_fields_of(ch, [c for c, _ in I.CONTACT_COLUMNS])
    toks = F.array(*[G.value_token(F.col(c), t) for c, t in typed])
    return ch.select("src_batch", "load_attempt_id", G.join_tokens(toks, F.lit(",")).alias("line"))


# ------------------------------------------------------------ descriptors


def descriptor_scan(spark, tables_dir):
    """Every descriptor file parsed into its top-level settings and its first failing check."""
    return Desc.descriptor_scan(_files(spark, tables_dir))


def descriptor_multi_scan(spark, tables_dir):
    """Descriptor files reached by each distinct request argument (files, or folders one level deep)."""
    args = R.request_arguments(_requests(spark, tables_dir)).select("arg")
    return Desc.resolve_arguments(args, _files(spark, tables_dir))


def field_catalog(spark, tables_dir):
    """Ordered (name, type, nullable, pivot) records of each parseable descriptor."""
    return Desc.field_catalog(_files(spark, tables_dir))


def descriptor_options(spark, tables_dir):
    """Delimiter, quote setting, header flag and output stem of each parseable descriptor."""
    return Desc.descriptor_options(_files(spark, tables_dir))


def descriptor_validation(spark, tables_dir):
    """Pass or fail per descriptor file, failing stems declared twice."""
    return Desc.descriptor_validation(_files(spark, tables_dir))


def duplicate_name_files(spark, tables_dir):
    """Output stems declared by more than one descriptor file."""
    return Desc.duplicate_name_files(_files(spark, tables_dir))


def descriptor_to_ddl(spark, tables_dir):
    """Typed schema text (`name` TYPE [NOT NULL], ...) of each parseable descriptor."""
    return Desc.descriptor_to_ddl(_files(spark, tables_dir))


def descriptor_summary(spark, tables_dir):
    """Field counts by type, required and pivot fields, and declared-count agreement."""
    return Desc.descriptor_summary(_files(spark, tables_dir))


def descriptor_change_log(spark, tables_dir):
    """Fields added, removed or retyped from each version of a stem's descriptor to the next."""
    return versions.descriptor_changes(table(spark, tables_dir, "descriptor_files"), table(spark, tables_dir, "descriptor_history"))


def renamed_fields(spark, tables_dir, min_similarity: float = 0.5):
    """Removed and added descriptor fields that are one field renamed."""
    return versions.renamed_fields(descriptor_change_log(spark, tables_dir), min_similarity)


# ------------------------------------------------------------ requests


def fault_select(spark, tables_dir):
    """Allowed fault kinds of each request, old spellings accepted, unknown names rejected."""
    return R.fault_select(_requests(spark, tables_dir))


def request_validation(spark, tables_dir):
    """Verdict per request with its parsed count, share and fault kinds."""
    return R.request_validation(_requests(spark, tables_dir), _files(spark, tables_dir))


def batch_name(spark, tables_dir):
    """Name of every batch an accepted request will write, per reached descriptor."""
    return R.batch_names(_requests(spark, tables_dir), _files(spark, tables_dir))


def request_row_plan(spark, tables_dir):
    """Rows, valid and faulty rows per accepted request and descriptor, exact and in whole blocks."""
    return R.request_row_plan(_requests(spark, tables_dir), _files(spark, tables_dir))


def generation_cost_estimate(spark, tables_dir):
    """Expected bytes of each accepted request's batches."""
    return R.generation_cost(_requests(spark, tables_dir), _files(spark, tables_dir))


def batch_name_collisions(spark, tables_dir):
    """Batch names two request outputs would share, with the request whose write survives."""
    return R.batch_name_collisions(_requests(spark, tables_dir), _files(spark, tables_dir))


def _request_slots(spark, tables_dir, whole_blocks: bool = False) -> DataFrame:
    req = R.parse_requests(_requests(spark, tables_dir)).where(F.col("row_count").isNotNull())
    n = mix.whole_blocks_count(F.col("row_count")) if whole_blocks else F.col("row_count").cast("bigint")
    return mix.expand_slots(req.withColumn("n", n), key_cols=("request_id",))


def row_source(spark, tables_dir, whole_blocks: bool = False):
    """Row slots of every request with a valid count."""
    return _request_slots(spark, tables_dir, whole_blocks).select("request_id", "row_id")


def quality_mix(spark, tables_dir, block: int = 10):
    """Which slots of each request's batch are faulty: the last k of every block."""
    s = _request_slots(spark, tables_dir)
    k = R.faulty_per_block(F.col("valid_pct"), block)
    return s.select("request_id", "row_id", mix.is_faulty(F.col("row_id"), k, block).alias("is_faulty"))


def fault_assign(spark, tables_dir):
    """The fault kind of every slot, drawn uniformly from the request's allowed kinds."""
    s = _request_slots(spark, tables_dir).where(F.col("fault_error").isNull())
    seed = F.coalesce(F.col("draw_key"), F.col("request_id"))
    kind = mix.assign_kind(F.col("row_id"), F.col("k"), F.col("kinds"), seed, F.lit("request"))
    return s.select("request_id", "row_id", kind.alias("kind"))


# ------------------------------------------------------------ row strategies


def _valid(spark, tables_dir):
    return Desc.valid_descriptors(_files(spark, tables_dir))


def valid_rows(spark, tables_dir, n: int = 1000, seed: int = SEED):
    """Valid tokens for 1000 rows of every valid descriptor."""
    return G.kind_rows(_valid(spark, tables_dir), n, "valid", seed).drop("fields")


def wrong_type_rows(spark, tables_dir, n: int = 1000, seed: int = SEED):
    """Wrong-typed tokens for 1000 rows of every valid descriptor."""
    return G.kind_rows(_valid(spark, tables_dir), n, "wrong_type", seed).drop("fields")


def extra_column_rows(spark, tables_dir, n: int = 1000, seed: int = SEED):
    """Valid tokens each followed by the extra literal column, 1000 rows per descriptor."""
    return G.kind_rows(_valid(spark, tables_dir), n, "extra_columns", seed).drop("fields")


def null_fault_rows(spark, tables_dir, n: int = 1000, seed: int = SEED):
    """Null-fault tokens for 1000 rows of every valid descriptor."""
    return G.kind_rows(_valid(spark, tables_dir), n, "null_fault", seed).drop("fields")


# ------------------------------------------------------------ generation


def generate_dataset(spark, tables_dir, path: str = CONTACT_DESCRIPTOR, n: int = 15000, valid_pct: float = 80.0,
                     faults=None, seed: int = SEED, whole_blocks: bool = False, run_ts=RUN_TS):
    """One labelled batch, also written as a batch folder under the work folder."""
    out = new_scratch(spark, "batches")
    df = G.generate_dataset(_files(spark, tables_dir), path, n, valid_pct, faults, seed, whole_blocks, run_ts,
                            out_dir=out)
    return df.select("row_id", "kind", "n_tokens", "line")


def custom_fault(spark, tables_dir, n: int = 10000, seed: int = SEED):
    """A caller-defined fault (``drop_last``: valid tokens minus the last) mixed with
    the built-in kinds."""
    df = G.generate_dataset(_files(spark, tables_dir), CONTACT_DESCRIPTOR, n, 0.0,
                            ["null_fault", "wrong_type", "extra_columns", "drop_last"], seed,
                            custom_faults={"drop_last": S.drop_last})
    return df.select("row_id", "kind", "n_tokens", "line")


def generate_catalog(spark, tables_dir, arguments=("/meta/ref/", "/meta/crm/feed003.dat.schema"), n: int = 1000,
                     valid_pct: float = 80.0, faults=None, seed: int = SEED, run_ts=RUN_TS):
    """One batch per descriptor reached from files and folders, written as batch folders."""
    out = new_scratch(spark, "catalog")
    return G.generate_catalog(_files(spark, tables_dir), list(arguments), n, valid_pct, faults, seed, run_ts,
                              out_dir=out)


def text_sink(spark, tables_dir):
    """Write the default catalog as batch folders and read the lines back."""
    out = new_scratch(spark, "sink")
    G.generate_catalog(_files(spark, tables_dir), ["/meta/ref/", "/meta/crm/feed003.dat.schema"], 1000, 80.0,
                       None, SEED, RUN_TS, out_dir=out)
    return read_batches(spark, out)


def orders_contact_slice(spark, tables_dir, valid_pct: float = 80.0, seed: int = SEED):
    """One contact-history line per order, the order key serving as slot."""
    desc = Desc.valid_descriptors(_files(spark, tables_dir)).where(F.col("path") == CONTACT_DESCRIPTOR)
    return G.generate_for_keys(table(spark, tables_dir, "orders"), "o_orderkey", desc, valid_pct, None, seed)


def inject_faults_into_table(spark, tables_dir, valid_pct: float = 80.0, faults=None, seed: int = SEED):
    """Contact rows rendered as lines, a share of them turned into labelled faults."""
    ch = table(spark, tables_dir, "contact_history")
    return G.inject_faults(ch, [c for c, _ in I.CONTACT_COLUMNS], valid_pct, faults, seed, ",", "contact_history")


def _all_fault_plans(valid, n, configs, seed=SEED):
    plans = None
    for kinds in configs:
        p = G.dataset_plan(valid, n, 0.0, list(kinds), seed, RUN_TS).withColumn("faults", F.lit(",".join(kinds)))
        plans = p if plans is None else plans.unionByName(p)
    return plans


def fault_share_check(spark, tables_dir, n: int = 100000, seed: int = SEED):
    """Fault kind shares of large all-faulty batches, for every valid descriptor."""
    valid = _valid(spark, tables_dir)
    plan = _all_fault_plans(valid, n, [list(R.FAULT_KINDS), ["null_fault", "wrong_type"]], seed)
    rows = G.render_slots(mix.expand_slots(plan, key_cols=("batch", "faults")))
    return (rows.groupBy(F.col("stream").alias("name_file"), "faults", "kind").agg(F.count("*").alias("rows"))
            .withColumn("share", F.col("rows") / F.lit(float(n))))


def null_coin_rate_check(spark, tables_dir, n: int = 100000, seed: int = SEED):
    """Null rate and survivor token types of the null fault per descriptor field."""
    r = G.kind_rows(_valid(spark, tables_dir), n, "null_fault", seed)
    cells = F.transform("fields", lambda f, i: F.struct(i.cast("int").alias("pos"), f["nullable"].alias("nullable"),
                                                        F.get(F.col("tokens"), i).alias("tok")))
    e = r.select("name_file", F.explode(cells).alias("c")).select("name_file", "c.*")
    tok = F.col("tok")
    is_double = (~F.startswith(tok, F.lit('"'))) & tok.rlike(r"^[0-9]+\.[0-9]+$")
    is_string = F.startswith(tok, F.lit('"')) & F.endswith(tok, F.lit('"')) & (F.length(tok) >= 2)
    match = F.when(F.col("nullable"), is_double).otherwise(is_string)
    agg = e.groupBy("name_file", "pos").agg(
        F.first("nullable").alias("nullable"), F.count(F.when(tok.isNull(), 1)).alias("nulls"),
        F.count(tok).alias("kept"), F.count(F.when(tok.isNotNull() & match, 1)).alias("kept_match"))
    return agg.select("name_file", "pos", "nullable", (F.col("nulls") / F.lit(float(n))).alias("null_share"),
                      F.when(F.col("kept") > 0, F.col("kept_match") / F.col("kept")).alias("kept_match_share"))


def fault_detection_matrix(spark, tables_dir, seed: int = SEED):
    """Generate every kind for every valid descriptor and count what the typed parse flags."""
    valid = _valid(spark, tables_dir)
    faulty = G.dataset_plan(valid, 10000, 0.0, list(R.FAULT_KINDS), seed, RUN_TS)
    clean = G.dataset_plan(valid, 1000, 100.0, list(R.FAULT_KINDS), seed, RUN_TS)
    plan = faulty.unionByName(clean)
    rows = G.render_slots(mix.expand_slots(plan))
    feed = P.feed_catalog(_files(spark, tables_dir)).select(
        F.col("stem").alias("stream"), "n_fields", "header_text").withColumn("header", F.lit(None).cast("int"))
    lines = rows.select("batch", "stream", "kind", "line", "fields", "delimiter",
                        (F.col("row_id") + 1).alias("line_no")).join(feed, "stream")
    parsed = P.parsed_lines(lines)
    agg = parsed.groupBy(F.col("stream").alias("name_file"), "kind").agg(
        F.count("*").alias("lines"), F.count(F.when(F.col("reason").isNotNull(), 1)).alias("flagged"))
    return agg.withColumn("share", F.col("flagged") / F.col("lines"))


def run_generation_requests(spark, tables_dir, out_dir: str | None = None):
    """Replay every request: write accepted requests' batches, record rejections.

    Batches land under ``<out>/<folder named by the request>/<batch>/``.  When two
    requests write the same batch name into the same folder, the later request's
    lines replace the earlier ones, as a rerun of the command line would.
    """
    out = out_dir or new_scratch(spark, "requests")
    return G.replay_requests(_requests(spark, tables_dir), _files(spark, tables_dir), out)


def round_trip_generate_load(spark, tables_dir):
    """Generate, write, read back by pattern and append-load: the two classic scenarios."""
    files = _files(spark, tables_dir)
    out = new_scratch(spark, "roundtrip")
    pattern = r"^(?<filename>feed0[0-9]{2}\.dat).*"
    results = []
    for scenario, n, p in (("valid", 1000, 100.0), ("invalid", 10, 20.0)):
        sub = f"{out}/{scenario}"
        gen = G.generate_dataset(files, CONTACT_DESCRIPTOR, n, p, None, SEED, True, RUN_TS, out_dir=f"{sub}/out")
        back = read_batches(spark, f"{sub}/out")
        selected = select_batches(back, pattern).withColumn("file", F.lit("")).withColumn(
            "line_no", F.lit(0).cast("bigint")).withColumn("landed_at", F.lit(RUN_TS))
        spec = P.feed_catalog(files).where(F.col("path") == CONTACT_DESCRIPTOR).first()
        lines = selected.drop("stem").select("*", *I._literal_feed(spec))
        parsed = P.parsed_lines(lines)
        target = f"{sub}/target"
        rows = I.target_rows(parsed, I.CONTACT_COLUMNS, RUN_TS, 1)
        rows.write.mode("append").parquet(target)
        written = gen.agg(F.count("*").alias("w"), F.count(F.when(F.col("kind") == "valid", 1)).alias("v")).first()
        read = selected.count()
        loaded = spark.read.parquet(target).count()
        results.append((scenario, written["w"], written["v"], read, loaded, read - loaded))
    return spark.createDataFrame(results, "scenario string, lines_written bigint, valid_lines bigint, "
                                          "lines_read bigint, rows_loaded bigint, rows_rejected bigint")


# ------------------------------------------------------------ landed lines


def batch_name_parse(spark, tables_dir):
    """Stem, declared shares and run minute of every landed batch name."""
    return L.batch_name_parse(_landed(spark, tables_dir))


def pattern_scan(spark, tables_dir, pattern: str = L.DEFAULT_PATTERN):
    """Landed lines of the batches a name pattern selects, with the captured stem."""
    return L.pattern_scan(_landed(spark, tables_dir), pattern)


def redelivered_file_dedup(spark, tables_dir):
    """Latest landed copy of every batch file, repeated rows once."""
    return L.redelivered_file_dedup(_landed(spark, tables_dir))


def batch_inventory(spark, tables_dir):
    """Files, deliveries, row counts and landing times per landed batch."""
    return L.batch_inventory(_landed(spark, tables_dir))


def latest_batch_per_stem(spark, tables_dir):
    """Newest well-formed batch of each output stem."""
    return L.latest_batch_per_stem(_landed(spark, tables_dir))


def missing_batches(spark, tables_dir):
    """Gaps in which a feed, by its own rhythm, should have delivered more batches."""
    return L.missing_batches(_landed(spark, tables_dir))


def late_batches(spark, tables_dir):
    """Batches whose first file landed more than a day after their run minute."""
    return L.late_batches(_landed(spark, tables_dir))


def landing_lag_quantiles(spark, tables_dir):
    """Median and 95th percentile landing lag per stem."""
    return L.landing_lag_quantiles(_landed(spark, tables_dir))


def orphan_batches(spark, tables_dir):
    """Landed batches no loader can process, with the reason."""
    landed = _landed(spark, tables_dir)
    files = _files(spark, tables_dir)
    counts = L.with_name_parts(landed.groupBy("batch").agg(F.count("*").alias("rows")))
    passing = P.feed_catalog(files).select("stem", F.lit(True).alias("_passes"))
    declared = (Desc.parse_descriptors(files).where(F.coalesce(F.col("name_file"), F.lit("")) != "")
                .select(F.col("name_file").alias("stem")).distinct().withColumn("_declared", F.lit(True)))
    j = counts.join(passing, "stem", "left").join(declared, "stem", "left")
    reason = (F.when(~F.col("well_formed"), F.lit("bad_batch_name"))
              .when(F.col("_passes").isNull() & F.col("_declared").isNotNull(), F.lit("invalid_descriptor"))
              .when(F.col("_passes").isNull(), F.lit("no_descriptor")))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("batch", "stem", "reason", "rows"))


def likely_descriptor(spark, tables_dir):
    """The descriptors that the lines of each orphan batch fit best."""
    return likely_descriptors(_landed(spark, tables_dir), _files(spark, tables_dir), orphan_batches(spark, tables_dir))


def covering_lines(spark, tables_dir):
    """A few landed lines per feed that show every token shape and fault it has."""
    return cover.covering_lines(_landed(spark, tables_dir), _files(spark, tables_dir))


def tokenize_lines(spark, tables_dir):
    """Landed lines split into tokens by their feed's delimiter, quotes honoured."""
    return P.tokenize_lines(_landed(spark, tables_dir), _files(spark, tables_dir))


def typed_parse_lines(spark, tables_dir):
    """Landed lines classed as data, header or empty, with typed values or the reason they fail."""
    return P.typed_parse_lines(_landed(spark, tables_dir), _files(spark, tables_dir))


def quarantine_bad_lines(spark, tables_dir):
    """Lines that cannot be loaded, also written to a quarantine folder loads never read."""
    q = P.quarantine(_landed(spark, tables_dir), _files(spark, tables_dir))
    path = new_scratch(spark, "quarantine")
    q.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def repaired_lines(spark, tables_dir, out_dir: str | None = None):
    """Quarantined lines that only one reading fits, written for loads to read; the rest stays quarantined."""
    files = _files(spark, tables_dir)
    return repair_quarantine(P.quarantine(_landed(spark, tables_dir), files), files, out_dir or new_scratch(spark, "repaired"))


def header_line_detection(spark, tables_dir):
    """Header lines at the top of landed files, declared or not."""
    return P.header_line_detection(_landed(spark, tables_dir), _files(spark, tables_dir))


def unbalanced_quote_lines(spark, tables_dir):
    """Landed lines with a quote that never closes."""
    return P.unbalanced_quote_lines(_landed(spark, tables_dir), _files(spark, tables_dir))


def non_ascii_lines(spark, tables_dir):
    """Landed lines holding characters outside printable ASCII, with the first one."""
    return P.non_ascii_lines(_landed(spark, tables_dir), _files(spark, tables_dir))


# ------------------------------------------------------------ profiles


def line_shape_profile(spark, tables_dir):
    """Token shape of every current data line and the fault shape it matches."""
    return Prof.line_shape_profile(_landed(spark, tables_dir), _files(spark, tables_dir))


def token_count_histogram(spark, tables_dir):
    """Current data lines per stem by token count, next to the field count."""
    return Prof.token_count_histogram(_landed(spark, tables_dir), _files(spark, tables_dir))


def field_type_violations(spark, tables_dir):
    """Tokens per stem and field that do not fit the declared type."""
    return Prof.field_type_violations(_landed(spark, tables_dir), _files(spark, tables_dir))


def null_rate_by_field(spark, tables_dir):
    """Share of empty tokens per stem and field."""
    return Prof.null_rate_by_field(_landed(spark, tables_dir), _files(spark, tables_dir))


def field_cardinality_profile(spark, tables_dir):
    """Estimated distinct values per stem and field."""
    return Prof.field_cardinality_profile(_landed(spark, tables_dir), _files(spark, tables_dir))


def token_length_quantiles(spark, tables_dir):
    """Token length quantiles and maximum per stem and field."""
    return Prof.token_length_quantiles(_landed(spark, tables_dir), _files(spark, tables_dir))


def field_patterns(spark, tables_dir, min_share: float = 0.01):
    """A few patterns that describe the tokens of each landed field, with their counts."""
    return patterns.field_patterns(_landed(spark, tables_dir), _files(spark, tables_dir), min_share)


def infer_line_schema(spark, tables_dir):
    """Field count and narrowest type per position inferred from the lines of each stem."""
    return Prof.infer_line_schema(_landed(spark, tables_dir), _files(spark, tables_dir))


def schema_drift_report(spark, tables_dir):
    """Positions where a stem's inferred schema disagrees with its descriptor."""
    return Prof.schema_drift_report(_landed(spark, tables_dir), _files(spark, tables_dir))


def batch_quality_report(spark, tables_dir):
    """Line kinds and parse outcomes per batch, next to its declared valid share."""
    return Prof.batch_quality_report(_landed(spark, tables_dir), _files(spark, tables_dir))


def declared_vs_observed_share(spark, tables_dir):
    """Valid-shaped share per batch against the share its name declares."""
    return Prof.declared_vs_observed_share(_landed(spark, tables_dir), _files(spark, tables_dir))


# ------------------------------------------------------------ loads and audits


def ingest_run_summary(spark, tables_dir):
    """Attempts, outcomes, rows and time span of each loader invocation."""
    return I.ingest_run_summary(table(spark, tables_dir, "ingest_log"))


def overlapping_loads(spark, tables_dir):
    """Pairs of load attempts that ran at the same time on one target."""
    return I.overlapping_loads(table(spark, tables_dir, "ingest_log"))


def column_dependencies(spark, tables_dir):
    """Which columns of the contact table, alone or up to three together, determine others."""
    return dependencies.column_dependencies(table(spark, tables_dir, "contact_history"))


def target_lineage_orphans(spark, tables_dir):
    """Target rows whose load attempt is missing, failed or names another batch."""
    return I.target_lineage_orphans(table(spark, tables_dir, "contact_history"),
                                    table(spark, tables_dir, "insurance_profiles"),
                                    table(spark, tables_dir, "ingest_log"))


def load_reconciliation(spark, tables_dir):
    """Logged row counts of successful loads against the rows in the targets."""
    return I.load_reconciliation(table(spark, tables_dir, "ingest_log"), table(spark, tables_dir, "contact_history"),
                                 table(spark, tables_dir, "insurance_profiles"))


def target_duplicate_loads(spark, tables_dir):
    """Batches appended to the contact table by more than one load."""
    return I.target_duplicate_loads(table(spark, tables_dir, "contact_history"))


def required_field_violations(spark, tables_dir):
    """Contact rows with null required keys, per source batch."""
    return I.required_field_violations(table(spark, tables_dir, "contact_history"))


def ingest_latency(spark, tables_dir):
    """Minutes each successful load waited after its batch first landed."""
    return I.ingest_latency(table(spark, tables_dir, "ingest_log"), _landed(spark, tables_dir))


def batches_pending_ingest(spark, tables_dir, pattern: str = L.DEFAULT_PATTERN):
    """Pattern-selected batches never loaded successfully, with their last attempt."""
    return I.batches_pending_ingest(_landed(spark, tables_dir), table(spark, tables_dir, "ingest_log"), pattern)


def failed_ingest_retry_list(spark, tables_dir):
    """Batches whose every load attempt failed or stopped."""
    return I.failed_ingest_retry_list(table(spark, tables_dir, "ingest_log"), _landed(spark, tables_dir))


def batch_lineage_report(spark, tables_dir):
    """Every written batch with its request, landed copies, load attempts and target rows."""
    return lineage.batch_lineage(*(table(spark, tables_dir, t) for t in (
        "write_log", "run_requests", "landed_lines", "ingest_log", "contact_history", "insurance_profiles")))


def repair_target_loads(spark, tables_dir, out_dir: str | None = None):
    """Write both targets without double and stray loads; returns what was done with each load."""
    tables = (table(spark, tables_dir, t) for t in ("contact_history", "insurance_profiles", "ingest_log"))
    return lineage.repair_targets(*tables, out_dir or new_scratch(spark, "repair"))


def lookalike_contacts(spark, tables_dir, n: int | None = None, seed: int = SEED):
    """Made-up contact rows with the value frequencies of the real ones."""
    return lookalikes(table(spark, tables_dir, "contact_history"), [c for c, _ in I.CONTACT_COLUMNS], n, seed)


def load_all_pending_feeds(spark, tables_dir, out_dir: str | None = None, run_ts=RUN_TS, attempt_id: int = 1_000_000):
    """Load the pending batches of all feeds, each into its descriptor's table; returns counts per batch."""
    return load_pending(_landed(spark, tables_dir), _files(spark, tables_dir), table(spark, tables_dir, "ingest_log"),
                        out_dir or new_scratch(spark, "pending"), run_ts, attempt_id)


def _load(spark, tables_dir, pattern, run_ts, attempt_id, replace=False, skip_committed=False, table_name=I.CONTACT_TABLE,
          target=None, log=None, run=None):
    """Load matching batches; returns the rows added and the table afterwards.

    Rows go to the ``target`` folder and entries to the ``log`` folder.  Without them, only what is new is written, to new
    folders, and the result is the given table with it.
    """
    root, columns = new_scratch(spark, "load"), I.TARGET_COLUMNS[table_name]
    given = table(spark, tables_dir, {I.CONTACT_TABLE: "contact_history", I.PROFILE_TABLE: "insurance_profiles"}[table_name])
    lines = I.selected_lines(_landed(spark, tables_dir), _files(spark, tables_dir), pattern, table_name)
    if skip_committed:
        done = I.committed_batches(spark.read.parquet(log) if log else table(spark, tables_dir, "ingest_log"), table_name)
        lines = lines.join(done, "batch", "left_anti")
    if target is None:
        I.init_target(given.limit(0), f"{root}/target", columns)
    rows = I.load_batches(spark, lines, table_name, target or f"{root}/target", log or f"{root}/log", f"{root}/quarantine",
                          f"{root}/staging", run_ts, attempt_id, pattern, replace=replace, run=run)
    after = I.read_target(spark, target or f"{root}/target", columns)
    if target is None:
        if replace:
            loaded = spark.read.parquet(f"{root}/staging").select(F.col("batch").alias("src_batch")).distinct()
            given = given.join(loaded, "src_batch", "left_anti")
        after = given.select(*after.columns).union(after)
    return rows, after


def ingest_append_batches(spark, tables_dir, pattern: str = I.CONTACT_PATTERN, run_ts=RUN_TS, attempt_id: int = 1_000_000,
                          target: str | None = None, log: str | None = None, run: str | None = None):
    """Load matching contact batches; returns the contact table afterwards."""
    return _load(spark, tables_dir, pattern, run_ts, attempt_id, target=target, log=log, run=run)[1]


def insurance_profile_load(spark, tables_dir, pattern: str = I.PROFILE_PATTERN, run_ts=RUN_TS, attempt_id: int = 1_000_000,
                           target: str | None = None, log: str | None = None, run: str | None = None):
    """Load matching profile batches; returns the profile table afterwards."""
    return _load(spark, tables_dir, pattern, run_ts, attempt_id, table_name=I.PROFILE_TABLE, target=target, log=log, run=run)[1]


def resume_ingest_after_stop(spark, tables_dir, pattern: str = I.CONTACT_PATTERN, run_ts=RUN_TS, attempt_id: int = 1_000_000,
                             target: str | None = None, log: str | None = None, run: str | None = None):
    """Load only the selected batches with no succeeded attempt; returns the rows added."""
    return _load(spark, tables_dir, pattern, run_ts, attempt_id, skip_committed=True, target=target, log=log, run=run)[0]


def batch_overwrite_load(spark, tables_dir, pattern: str = I.CONTACT_PATTERN, run_ts=RUN_TS, attempt_id: int = 1_000_000,
                         target: str | None = None, log: str | None = None, run: str | None = None):
    """Reload matching batches, replacing their rows; returns the contact table afterwards."""
    return _load(spark, tables_dir, pattern, run_ts, attempt_id, replace=True, target=target, log=log, run=run)[1]


def append_load(spark, tables_dir, pattern: str = I.CONTACT_PATTERN, descriptor: str = CONTACT_DESCRIPTOR, run_ts=RUN_TS,
                attempt_id: int = 1_000_000, target: str | None = None, run: str | None = None):
    """Append every pattern-selected line parsed by one descriptor; returns the target."""
    folder = target or new_scratch(spark, "append")
    I.append_load(_landed(spark, tables_dir), _files(spark, tables_dir), folder, descriptor, pattern, run_ts, attempt_id, run=run)
    after = I.read_target(spark, folder, I.CONTACT_COLUMNS)
    return after if target else table(spark, tables_dir, "contact_history").select(*after.columns).union(after)


# ------------------------------------------------------------ streams


def stream_ingest_landed_lines(spark, tables_dir, pattern: str = I.CONTACT_PATTERN):
    """Ingest landed lines as a stream of landing files; returns the rows added."""
    from feedforge.streaming import ingest as SI

    root = new_scratch(spark, "stream-ingest")
    SI.stage_landing(_landed(spark, tables_dir), f"{root}/landing")
    q = SI.start_ingest(spark, f"{root}/landing", _files(spark, tables_dir), f"{root}/state", f"{root}/checkpoint",
                        pattern)
    q.awaitTermination()
    return SI.read_ingested(spark, f"{root}/state")


def stream_generate_requests(spark, tables_dir):
    """Replay generation requests as a stream of request files; returns the verdicts."""
    from feedforge.streaming import requests as SR

    root = new_scratch(spark, "stream-requests")
    SR.stage_requests(_requests(spark, tables_dir), f"{root}/requests")
    q = SR.start_replay(spark, f"{root}/requests", _files(spark, tables_dir), f"{root}/out", f"{root}/state",
                        f"{root}/checkpoint")
    q.awaitTermination()
    return SR.read_verdicts(spark, f"{root}/state")
