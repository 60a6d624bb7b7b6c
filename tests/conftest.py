import os
import tempfile

import pytest

from feedforge.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(4, shuffle_partitions=8, app="feedforge-tests")
    if not s.conf.get("spark.checkpoint.dir", None):
        d = tempfile.mkdtemp(prefix="feedforge-tests-")
        s.sparkContext.setCheckpointDir(d)
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="feedforge-run-")


def descriptor(name_file, fields, delimiter=",", **extra):
    """A descriptor body in the shape feed teams write (keys in any order)."""
    import json

    body = {"nameFile": name_file, "delimiter": delimiter, "quoteChar": "\"", "header": 0, "footer": 0,
            "fields": [{"name": n, "hiveType": t, "nullable": nl, "pivot": pv} for n, t, nl, pv in fields]}
    body.update(extra)
    return json.dumps(body)


@pytest.fixture(scope="session")
def describe():
    """The function that writes descriptor bodies."""
    return descriptor


CONTACT_FIELDS = [("parcel", "double", False, False), ("route", "double", False, False), ("weight", "double", True, False),
                  ("picked_up", "string", True, False), ("delivered", "string", True, False), ("remark", "string", True, False),
                  ("depot", "string", True, False)]
PROFILE_FIELDS = [(f"answer_{i}", "string", True, False) for i in range(1, 16)]
COVERAGE_FIELDS = [("id", "int", False, True), ("quantity", "int", True, False), ("code", "string", False, False),
                   ("ratio[a,b]", "double", True, False)]


@pytest.fixture(scope="session")
def catalog(spark):
    """A small descriptor folder with clean and broken files (made up for the tests)."""
    import datetime as dt

    ts = dt.datetime(2023, 5, 1)
    coverage = descriptor("other003.dat", COVERAGE_FIELDS, delimiter=";")
    coverage_pretty = coverage.replace(", ", ",\n  ")
    rows = [
        ("/meta/crm/feed001.dat.schema", ts, descriptor("feed001.dat", CONTACT_FIELDS, tableName="crm_contact_hist")),
        ("/meta/ins/feed002.dat.schema", ts, descriptor("feed002.dat", PROFILE_FIELDS, header=1,
                                                         tableName="ins_profile")),
        ("/meta/ref/other003.dat.schema", ts, coverage_pretty),
        ("/meta/ref/_SUCCESS", ts, ""),
        ("/meta/ref/notes.txt", ts, "Feed metadata lives here."),
        ("/meta/bad/trunc.schema", ts, descriptor("t1.dat", CONTACT_FIELDS)[:40]),
        ("/meta/bad/two.schema", ts, descriptor("t2.dat", CONTACT_FIELDS) + " {}"),
        ("/meta/bad/nofields.schema", ts, '{"nameFile": "t3.dat", "delimiter": ","}'),
        ("/meta/bad/empty.schema", ts, '{"nameFile": "t4.dat", "delimiter": ",", "fields": []}'),
        ("/meta/bad/nonull.schema", ts, '{"nameFile": "t5.dat", "delimiter": ",", "fields": '
                                        '[{"name": "a", "hiveType": "int", "pivot": false}]}'),
        ("/meta/bad/date.schema", ts, descriptor("t6.dat", [("d", "date", True, False)])),
        ("/meta/bad/upper.schema", ts, descriptor("t7.dat", [("d", "Double", True, False)])),
        ("/meta/bad/noname.schema", ts, '{"delimiter": ",", "fields": [{"name": "a", "hiveType": "int", '
                                        '"nullable": true, "pivot": false}]}'),
        ("/meta/bad/numname.schema", ts, '{"nameFile": 5, "delimiter": ",", "fields": [{"name": "a", '
                                         '"hiveType": "int", "nullable": true, "pivot": false}]}'),
        ("/meta/dup/a.schema", ts, descriptor("dup.dat", CONTACT_FIELDS)),
        ("/meta/dup/b.schema", ts, descriptor("dup.dat", CONTACT_FIELDS)),
    ]
    return spark.createDataFrame(rows, "path string, modified_at timestamp, body string")
