import uuid

import pytest
from placelink.sources.deliveries import Delivery, open_quarantine_table
from placelink.specs import FeedSpec, TableSpec
from tests.support import rows

SHOPS = FeedSpec(
    "shops",
    (TableSpec("shops", {"source_id": "shop_id", "state": "state", "name": "name"}),),
)

# The malformed lines are synthetic test data.
FILES = {
    "shops/a.csv": [
        *(
            "",
            "Shop ID,NAME,State,Name",
            '1,"Joe, ""Jr""",CA,ignored',
            "2, N/A,CA",
            '3,"NULL",CA,',
            "4,Far,ZZ",
        ),
        *('5,"cut short', '6,mid"quote,CA', "7,One,CA,too,many"),
    ],
    "shops/b.csv": [
        "state,name,shop id",
        *(f"CA,Shop {shop_id},{shop_id}" for shop_id in range(100, 400)),
    ],
    "shops/c.csv": ["Shop ID,State", "8,CA"],
    "shops/d.csv": ["Shop ID,State,Name"],
}


def test_all_rejected_files_are_logged_and_quarantined_even_if_header_only(
    spark, tmp_path, caplog
):
    headers_df = spark.range(1500).selectExpr(
        "id AS line_id", "id AS file_id", "'shops' AS layout", "'State' AS line"
    )
    quarantine = open_quarantine_table(spark, str(tmp_path))
    Delivery(headers_df, [SHOPS]).set_aside(quarantine)
    assert [
        int(message.split()[2]) for message in caplog.messages if "refused" in message
    ] == list(range(1500))
    quarantined_df = quarantine.read().select("file_id", "line", "missing_columns")
    assert rows(quarantined_df) == rows(
        (file_id, "State", ["name", "shop_id"]) for file_id in range(1500)
    )


def test_long_fields_are_not_truncated(table):
    name = 'say "a", ' * 50_000
    lines = ["shop id,state,name", '1,CA,"' + name.replace('"', '""') + '"']
    lines_df = table("line_id bigint, line string", enumerate(lines)).selectExpr(
        "*", "1L file_id", "'shops' layout"
    )
    assert Delivery(lines_df, [SHOPS]).rows().first()["name"] == name


@pytest.fixture
def database(spark):
    """Return a new database's URL and a JDBC statement. Derby is embedded in Spark's JVM and opens no port."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    return (
        url,
        java.sql.DriverManager.getConnection(f"{url};create=true").createStatement(),
    )
