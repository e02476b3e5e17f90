import os

from revlens.sources.csv_files import read_header_csv, read_review_csv, write_review_table

# a made-up review file in Latin-1 with a doubled quote, a two-line text and backslashes
REVIEWS = '"2","café","say ""hi"", ok"\n"1","","two\nlines"\n"1","NA","back\\slash\\"\n"2","t","x"\n'


def test_review_csv_round_trip(spark, scratch):
    path = os.path.join(scratch, "reviews.csv")
    with open(path, "wb") as f:
        f.write(REVIEWS.encode("latin-1"))
    df = read_review_csv(spark, path)
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(2, "café", 'say "hi", ok'), (1, None, "two\nlines"), (1, "NA", "back\\slash\\"), (2, "t", "x")]
    out = os.path.join(scratch, "table")
    write_review_table(df, out)
    assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, df.collect()))


def test_header_csv(spark, scratch):
    path = os.path.join(scratch, "houses.csv")
    with open(path, "w") as f:
        f.write("Id,Name,Price\n1,A,NA\n2,B,3.5\n")
    df = read_header_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "double"]
    assert [tuple(r) for r in df.collect()] == [(1, "A", None), (2, "B", 3.5)]
