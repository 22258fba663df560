"""CSV exports with different headers, odd fields and very long lines."""

import time

from flowcast.sources.exports import scan_csv

SCHEMA = "file_name string, line_no long, line string"


def lines(spark, **files):
    return spark.createDataFrame([(f"{name}.csv", k + 1, line) for name, rows in files.items() for k, line in enumerate(rows)], SCHEMA)


def test_each_file_has_its_own_header(spark):
    files = lines(spark, a=["id,name,site", "1,x,Lab", "2, y ,\"Lab, East\""], b=["site,id,name", "Hub,3,", "Hub,4"], c=["id,extra", "5,\"say \"\"hi\"\"\""], d=["id,name,site"])
    got = scan_csv(files)
    assert got.dtypes == [("id", "bigint"), ("name", "string"), ("site", "string"), ("extra", "string")]
    assert sorted(map(tuple, got.collect())) == [(1, "x", "Lab", None), (2, " y ", "Lab, East", None), (3, None, "Hub", None), (5, None, None, 'say "hi"')]


def test_columns_are_numbers_only_if_all_values_are(spark):
    got = scan_csv(lines(spark, a=["n,big,none,mixed", "1,99999999999999999999,,7", "-2,1,,"], b=["mixed,n", "x,+3", "", "1,2,3"]))
    assert dict(got.dtypes) == {"n": "bigint", "big": "string", "none": "string", "mixed": "string"}
    assert got.count() == 3


def test_time_grows_with_the_line_not_its_square(spark):
    def seconds(fields):
        data = lines(spark, a=["a,b", '"' + "x,\"\"y\"\"," * fields + '",1'])
        began = time.time()
        assert len(scan_csv(data).first()["a"]) == 6 * fields
        return time.time() - began

    seconds(10)
    assert seconds(500_000) < 20


def test_no_files(spark):
    assert scan_csv(lines(spark, a=["a"]).limit(0)).isEmpty()
