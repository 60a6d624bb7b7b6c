"""The heavy jobs stay in the JVM: no Python evaluation in their physical plans, and
column pruning reaches the landed-line scan."""

from feedforge.operators import generate as G
from feedforge.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_generation_has_no_python(spark, catalog):
    p = plan_text(G.generate_dataset(catalog, "/meta/crm/feed001.dat.schema", 1000, 80))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_parsing_and_loads_have_no_python(spark, small_dir):
    for job in (jobs.typed_parse_lines, jobs.line_shape_profile, jobs.field_cardinality_profile,
                jobs.batch_quality_report):
        p = plan_text(job(spark, small_dir))
        assert "EvalPython" not in p and "PythonUDF" not in p, job.__name__


def test_landed_scan_reads_only_needed_columns(spark, small_dir):
    p = plan_text(jobs.batch_inventory(spark, small_dir))
    assert "landed_lines" in p and "line:string" not in p
