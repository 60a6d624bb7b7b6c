"""Generation of labelled batches of delimited lines.

The plan is data: one row per batch with its stream (output stem), seed, slot count,
faulty slots per block, allowed kinds, typed field list and delimiter.  Slots are
exploded from that plan on the executors, each slot gets its kind and its tokens from
pure Column expressions, and the tokens are joined into a line.  One projection
serves any number of descriptors and requests, so the plan does not grow with the
catalog, and no row ever passes through the driver.
"""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedforge.functions import draws as D
from feedforge.functions import names
from feedforge.operators import mix, strategies as S
from feedforge.sources import descriptors as Desc
from feedforge.sources.batches import write_batches, write_folders
from feedforge.sources.requests import FAULT_ALIASES, FAULT_KINDS

DEFAULT_SEED = 42


def join_tokens(tokens: Column, delimiter: Column) -> Column:
    """Tokens joined by the delimiter; a null token is written as empty text."""
    return F.call_function("array_join", tokens, delimiter, F.lit(""))


def render_slots(slots: DataFrame, strategies: Mapping[str, S.Strategy] | None = None, block: int = 10) -> DataFrame:
    """Add ``kind``, ``tokens``, ``n_tokens`` and ``line`` to slot rows.

    ``slots`` needs ``row_id``, ``stream``, ``seed``, ``k``, ``kinds``, ``fields`` and
    ``delimiter``.
    """
    strat = dict(strategies) if strategies is not None else dict(S.BUILTIN)
    row_id, seed, stream = F.col("row_id"), F.col("seed"), F.col("stream")
    df = slots.withColumn("kind", mix.assign_kind(row_id, F.col("k"), F.col("kinds"), seed, stream, block))
    df = df.withColumn("tokens", S.render(F.col("kind"), S.cells(F.col("fields"), seed, stream, row_id), strat))
    return (df.withColumn("n_tokens", F.size("tokens").cast("int"))
            .withColumn("line", join_tokens(F.col("tokens"), F.col("delimiter"))))


def resolve_faults(faults: Sequence[str] | str | None, strategies: Mapping[str, S.Strategy]) -> list[str]:
    """Allowed kinds from a list (or comma text) of names: built-ins in canonical order
    (old spellings accepted), then custom kinds in the order given."""
    if faults is None:
        return list(FAULT_KINDS)
    if isinstance(faults, str):
        faults = faults.split(",")
    wanted = []
    for raw in faults:
        name = raw.strip()
        if not name:
            continue
        name = FAULT_ALIASES.get(name, name)
        if name == S.VALID or name not in strategies:
            raise ValueError(f"unknown fault {raw!r}")
        if name not in wanted:
            wanted.append(name)
    builtin = [k for k in FAULT_KINDS if k in wanted]
    return builtin + [k for k in wanted if k not in FAULT_KINDS]


def clamp_pct(p: float) -> float:
    p = float(p)
    return 100.0 if (math.isnan(p) or p < 0 or p > 100) else p


def faulty_per_block(p: float, block: int = 10) -> int:
    return int(math.floor((100.0 - p) * block / 100.0))


def whole_blocks(n: int) -> int:
    return 10 * math.ceil((n - 1) / 10) if n >= 2 else 0


def _check_descriptors(files: DataFrame, paths: DataFrame) -> None:
    """Raise naming the first reached descriptor that cannot drive generation, or two
    reached descriptors that share an output stem.  Only reached descriptors come to
    the driver (bounded metadata)."""
    verdicts = Desc.validate_descriptors(Desc.parse_descriptors(files)).select(
        "path", "name_file", "reason", F.lit(True).alias("known"))
    rows = paths.join(verdicts, "path", "left").select("path", "name_file", "reason", "known").collect()
    for r in sorted(rows, key=lambda r: r["path"]):
        if not r["known"]:
            raise ValueError(f"there is no descriptor file {r['path']}")
        if r["reason"] is not None:
            raise ValueError(f"descriptor {r['path']} cannot be used: {r['reason']}")
    seen: dict[str, str] = {}
    for r in sorted(rows, key=lambda r: r["path"]):
        if r["name_file"] in seen:
            raise ValueError(f"descriptors {seen[r['name_file']]} and {r['path']} both declare {r['name_file']}")
        seen[r["name_file"]] = r["path"]


def _ts(run_ts) -> Column:
    if run_ts is None:
        run_ts = _dt.datetime.now(_dt.timezone.utc)
    if isinstance(run_ts, str):
        return F.to_timestamp(F.lit(run_ts))
    return F.lit(run_ts)


def dataset_plan(descriptors: DataFrame, n: int, valid_pct: float, kinds: list[str], seed: int,
                 run_ts=None, block: int = 10) -> DataFrame:
    p = clamp_pct(valid_pct)
    k = faulty_per_block(p, block)
    if k > 0 and not kinds:
        raise ValueError("no fault kinds allowed while the valid share leaves faulty rows")
    return descriptors.select(
        F.col("name_file").alias("stream"),
        names.batch_name(F.col("name_file"), F.lit(p), _ts(run_ts)).alias("batch"),
        F.lit(int(seed)).cast("bigint").alias("seed"),
        F.lit(int(n)).cast("bigint").alias("n"),
        F.lit(k).alias("k"),
        F.array(*[F.lit(x) for x in kinds]).cast("array<string>").alias("kinds"),
        "fields", "delimiter")


def generate_dataset(files: DataFrame, path: str, n: int, valid_pct: float = 100.0,
                     faults: Sequence[str] | str | None = None, seed: int = DEFAULT_SEED,
                     whole_blocks_count: bool = False, run_ts=None, out_dir: str | None = None,
                     custom_faults: Mapping[str, S.Strategy] | None = None, block: int = 10) -> DataFrame:
    """One labelled batch for the descriptor at ``path``.

    Returns ``(batch, row_id, kind, n_tokens, line)``; when ``out_dir`` is given the
    lines are also written as one batch folder, replacing only a batch of that name.
    An invalid descriptor or a negative count raises before any row is generated.
    """
    if n < 0:
        raise ValueError(f"row count must not be negative, got {n}")
    strat = S.with_custom_faults(custom_faults)
    kinds = resolve_faults(faults, strat)
    spark = files.sparkSession
    _check_descriptors(files, spark.createDataFrame([(path,)], "path string"))
    desc = Desc.valid_descriptors(files).where(F.col("path") == path)
    m = whole_blocks(n) if whole_blocks_count else n
    plan = dataset_plan(desc, m, valid_pct, kinds, seed, run_ts, block)
    out = render_slots(mix.expand_slots(plan), strat, block).select(
        "batch", "row_id", "kind", "n_tokens", "line")
    if out_dir is not None:
        write_batches(out, out_dir, [r["batch"] for r in plan.select("batch").distinct().collect()])
    return out


def generate_catalog(files: DataFrame, arguments: Sequence[str], n: int, valid_pct: float = 100.0,
                     faults: Sequence[str] | str | None = None, seed: int = DEFAULT_SEED,
                     run_ts=None, out_dir: str | None = None, whole_blocks_count: bool = False,
                     custom_faults: Mapping[str, S.Strategy] | None = None, block: int = 10) -> DataFrame:
    """One batch per descriptor reached from files and folders, sharing every setting.

    Every reached descriptor is validated before anything is written; draws are keyed
    by each descriptor's output stem, so batches differ.  Returns
    ``(batch, row_id, kind, line)``.
    """
    if n < 0:
        raise ValueError(f"row count must not be negative, got {n}")
    strat = S.with_custom_faults(custom_faults)
    kinds = resolve_faults(faults, strat)
    spark = files.sparkSession
    args = spark.createDataFrame([(a,) for a in arguments], "arg string")
    reach = Desc.resolve_arguments(args, files)
    missing = [r["arg"] for r in reach.where(~F.col("found")).select("arg").collect()]
    if missing:
        raise ValueError(f"descriptor argument reaches no file: {sorted(missing)[0]}")
    paths = reach.select("path").distinct()
    _check_descriptors(files, paths)
    desc = Desc.valid_descriptors(files).join(paths, "path")
    m = whole_blocks(n) if whole_blocks_count else n
    plan = dataset_plan(desc, m, valid_pct, kinds, seed, run_ts, block)
    out = render_slots(mix.expand_slots(plan), strat, block).select("batch", "row_id", "kind", "line")
    if out_dir is not None:
        write_batches(out, out_dir, [r["batch"] for r in plan.select("batch").distinct().collect()])
    return out


def generate_for_keys(rows: DataFrame, key: str, descriptor: DataFrame, valid_pct: float = 80.0,
                      faults: Sequence[str] | str | None = None, seed: int = DEFAULT_SEED,
                      custom_faults: Mapping[str, S.Strategy] | None = None, block: int = 10) -> DataFrame:
    """Generate one line per row of an existing keyed table, the key serving as slot.

    ``descriptor`` is a one-row descriptor DataFrame whose settings become literals of
    the projection, so the keyed table is read once with no join.  Returns
    ``(key, kind, line)``.
    """
    strat = S.with_custom_faults(custom_faults)
    kinds = resolve_faults(faults, strat)
    plan = dataset_plan(descriptor, 0, valid_pct, kinds, seed, None, block).drop("n", "batch")
    # The settings of one descriptor come to the driver and return as literals.
    spec = plan.first()
    if spec is None:
        raise ValueError("descriptor not found")
    lit_fields = F.array(*[F.struct(F.lit(f["name"]).alias("name"), F.lit(f["hive_type"]).alias("hive_type"),
                                    F.lit(f["nullable"]).alias("nullable"), F.lit(f["pivot"]).alias("pivot"))
                           for f in spec["fields"]])
    slots = rows.select(F.col(key).alias("row_id")).select(
        "row_id", F.lit(spec["stream"]).alias("stream"), F.lit(spec["seed"]).alias("seed"),
        F.lit(spec["k"]).alias("k"), F.array(*[F.lit(x) for x in spec["kinds"]]).cast("array<string>").alias("kinds"),
        lit_fields.alias("fields"), F.lit(spec["delimiter"]).alias("delimiter"))
    return render_slots(slots, strat, block).select(F.col("row_id").alias(key), "kind", "line")


def kind_rows(descriptors: DataFrame, n: int, kind: str, seed: int = DEFAULT_SEED,
              strategies: Mapping[str, S.Strategy] | None = None) -> DataFrame:
    """``n`` rows of one kind for every descriptor: ``(name_file, row_id, tokens)``."""
    strat = S.with_custom_faults(None) if strategies is None else dict(strategies)
    plan = descriptors.select(F.col("name_file").alias("stream"), F.col("name_file").alias("batch"),
                              F.lit(int(seed)).cast("bigint").alias("seed"), F.lit(int(n)).cast("bigint").alias("n"),
                              "fields", "delimiter")
    cells = S.cells(F.col("fields"), F.col("seed"), F.col("stream"), F.col("row_id"))
    return mix.expand_slots(plan).select(F.col("stream").alias("name_file"), "row_id", strat[kind](cells).alias("tokens"),
                                         "fields")


def typed_fields_of(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str]]:
    """(name, hive type) of table columns, for rendering a typed table as lines."""
    kinds = {"double": "double", "string": "string", "int": "int", "bigint": "int"}
    out = []
    for c in columns:
        t = df.schema[c].dataType.simpleString()
        if t not in kinds:
            raise ValueError(f"column {c} has type {t}, which has no token form")
        out.append((c, kinds[t]))
    return out


def value_token(c: Column, hive_type: str) -> Column:
    """A typed value as a token: numbers printed, strings quoted, null as null."""
    return D.quote_token(c) if hive_type == "string" else c.cast("string")


def inject_faults(table: DataFrame, columns: Sequence[str], valid_pct: float = 80.0,
                  faults: Sequence[str] | str | None = None, seed: int = DEFAULT_SEED, delimiter: str = ",",
                  stream: str = "table", block: int = 10) -> DataFrame:
    """Render an existing typed table as lines and turn a share of them into faults.

    Rows are numbered 0..N-1 (any order); the quality mix and fault draw give each a
    kind.  valid: the row's own values; extra_columns: own values each followed by
    the literal extra column; null_fault: each own token emptied on a fair coin;
    wrong_type: drawn tokens of the wrong type.  Returns ``(row_id, kind, line)``.
    """
    strat = dict(S.BUILTIN)
    kinds = resolve_faults(faults, strat)
    p = clamp_pct(valid_pct)
    k = faulty_per_block(p, block)
    if k > 0 and not kinds:
        raise ValueError("no fault kinds allowed while the valid share leaves faulty rows")
    typed = typed_fields_of(table, columns)
    df = mix.dense_index(table.select(*columns))
    row_id = F.col("row_id")
    kind = mix.assign_kind(row_id, F.lit(k), F.array(*[F.lit(x) for x in kinds]).cast("array<string>"),
                           F.lit(seed), F.lit(stream), block)
    own = F.array(*[value_token(F.col(c), t) for c, t in typed])
    fields = F.array(*[F.struct(F.lit(c).alias("name"), F.lit(t).alias("hive_type"), F.lit(True).alias("nullable"),
                                F.lit(False).alias("pivot")) for c, t in typed])
    cs = S.cells(fields, F.lit(seed), F.lit(stream), row_id)
    own_cells = F.arrays_zip(own.alias("tok"), cs.alias("c"))
    nulled = F.transform(own_cells, lambda x: F.when(~x["c"]["coin"], x["tok"]))
    extra = F.flatten(F.transform(own, lambda t: F.array(t, F.lit(D.EXTRA_TOKEN))))
    tokens = (F.when(F.col("kind") == "valid", own)
              .when(F.col("kind") == "extra_columns", extra)
              .when(F.col("kind") == "null_fault", nulled)
              .when(F.col("kind") == "wrong_type", S.wrong_type_tokens(cs)))
    return (df.withColumn("kind", kind)
            .select("row_id", "kind", join_tokens(tokens, F.lit(delimiter)).alias("line")))


def plan_requests(requests: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verdicts on generation requests, and the batches that the accepted ones ask for.

    Verdicts: ``(request_id, status, reason, n_batches, n_lines, n_valid)``, one row per request.  Of the batches,
    ``folder`` is the place that the request names, without slashes around it, and the batch name below; the parts
    ``.`` and ``..`` are left out, so that no request can write elsewhere.  Row counts are in whole blocks, the seed is
    the ``draw_key`` (or else the request id) and the run time that of the submission.
    """
    from feedforge.sources import requests as R

    # Both feed several actions; a reliable checkpoint computes each once and cuts its lineage.
    req = R.validate_requests(requests, files).checkpoint()
    parts = F.filter(F.split("out_dir", "/"), lambda part: ~part.isin("", ".", ".."))
    plan = (R.outputs_of(req, files)
            .select("request_id", "path", "batch", "submitted_at",
                    F.array_join(F.concat(parts, F.array("batch")), "/").alias("folder"),
                    F.col("name_file").alias("stream"),
                    F.coalesce(F.col("draw_key"), F.col("request_id")).alias("seed"),
                    mix.whole_blocks_count(F.col("row_count")).alias("n"), "k", "kinds", "fields", "delimiter")
            .checkpoint())
    per = plan.groupBy("request_id").agg(
        F.count_distinct("batch").cast("int").alias("n_batches"), F.sum("n").cast("bigint").alias("n_lines"),
        F.sum((F.col("n") / 10 * (10 - F.col("k"))).cast("bigint")).alias("n_valid"))
    verdicts = (req.select("request_id", "reason").join(per, "request_id", "left")
                .select("request_id", F.when(F.col("reason").isNull(), "ok").otherwise("rejected").alias("status"),
                        "reason", F.coalesce("n_batches", F.lit(0)).cast("int").alias("n_batches"),
                        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                        F.coalesce("n_valid", F.lit(0)).cast("bigint").alias("n_valid")))
    return verdicts, plan


def latest_claims(plan: DataFrame) -> DataFrame:
    """The last submission that asks for each folder: ``(folder, claim)``, a claim being its time and request id."""
    return plan.groupBy("folder").agg(F.max(F.struct("submitted_at", "request_id")).alias("claim"))


def write_requested(plan: DataFrame, claims: DataFrame, out_dir: str) -> None:
    """Generate the batches of the requests that hold the given claims and write each to ``<out_dir>/<folder>/``."""
    won = plan.join(claims.select("folder", "claim.request_id"), ["folder", "request_id"])
    lines = render_slots(mix.expand_slots(won, key_cols=("folder",)))
    write_folders(lines.select("folder", "line"), won, out_dir)


def replay_requests(requests: DataFrame, files: DataFrame, out_dir: str) -> DataFrame:
    """Run logged generation requests as the command line would; returns the verdicts of `plan_requests`.

    Batches are written to ``<out_dir>/<folder named by the request>/<batch>/``.  When two requests name the same batch
    in the same folder, the later submission wins, also when it has no lines.
    """
    verdicts, plan = plan_requests(requests, files)
    write_requested(plan, latest_claims(plan), out_dir)
    return verdicts
