"""CSV downloads of every layout against Python's own CSV reader."""

from __future__ import annotations

import csv
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from grantscope import jobs
from grantscope.plans.donations import DonationWorkload
from grantscope.plans.materialize import shared_folder
from grantscope.sources.exports import read_explorer_csv
from grantscope.sources.tables import RawTables

LINES = "file_id long, source string, chain_id long, line_no long, line string"


def test_explorer_exports_match_a_csv_reader(spark, tables_sf001):
    rows = spark.read.parquet(f"{tables_sf001}/export_lines.parquet").where("source != 'attestations'").orderBy("file_id", "line_no").collect()
    heads, want = {}, {}
    for row in rows:
        fields = next(csv.reader([row.line.rstrip("\r")]))
        if row.line_no == 1:
            heads[row.file_id] = fields
            continue
        value = {k: v or None for k, v in zip(heads[row.file_id], fields)}
        eth, wei = value.get("Value_IN(ETH)"), value.get("Value")
        exact = int(Decimal(eth).scaleb(18)) if eth else int(Decimal(wei))
        time = value.get("UnixTimestamp")
        lower = [value[x] and value[x].lower() for x in ("Txhash", "From", "To")]
        want[row.source, row.chain_id, lower[0]] = (time and int(time), lower[1], lower[2], exact, value.get("Status"), value["Method"])
    got = {tuple(r)[:3]: (*tuple(r)[3:6], int(r.value_wei), r.tx_status, r.method) for r in jobs.read_explorer_csv(spark, tables_sf001).collect()}
    assert got == want


def test_quotes_commas_and_extra_fields(spark):
    # Made-up export with a name that holds a comma, a doubled quote and one field more than its header.
    lines = [(1, "pool", 10, 1, '"Txhash","Method","Value_IN(ETH)"\r'), (1, "pool", 10, 2, '"0xA","Give, ""now""","200000000000000",""\r'), (1, "pool", 10, 3, "0xb,,\r")]
    rows = {r.tx_hash: r for r in read_explorer_csv(spark.createDataFrame(lines, LINES)).collect()}
    assert rows["0xa"].method == 'Give, "now"' and int(rows["0xa"].value_wei) == 2 * 10**32
    assert rows["0xb"].method is None and rows["0xb"].value_wei is None


def test_wide_lines_and_repeated_names(spark):
    # Made-up export of 42 columns, with two pairs of equal names.
    names = ["Note", "Note", *(f"c{n}" for n in range(36)), "Txhash", "Method", "Method", "Value"]
    values = ["x", "y", *"a" * 36, "0xC", "Allocate", "other", "7"]
    lines = [(1, "wrapper", 324, 1, ",".join(names)), (1, "wrapper", 324, 2, ",".join(values))]
    (row,) = read_explorer_csv(spark.createDataFrame(lines, LINES)).collect()
    assert (row.tx_hash, row.method, int(row.value_wei)) == ("0xc", "Allocate", 7)


#: Columns of the files written below, by the raw table's column; names repeat, and each file has over 32 columns.
LONG = {"txhash": "Txhash", "unix_timestamp": "UnixTimestamp", "from_address": "From", "to_address": "To", "value_in_eth": "Value_IN(ETH)", "status": "Status", "method": "Method"}
SHORT = {"txhash": "Txhash", "method": "Method", "from_address": "From", "to_address": "To", "value_wei": "Value"}
RECORD = {"attester": "attester", "data": "data", "recipient": "recipient", "txid": "txid", "uid": "id", "time": "time", "time_created": "timeCreated"}


def write_csv(df, folder, source, chain_id, columns):
    """A file with quoted values, and with 30 more columns before the wanted ones."""
    quoted = lambda x: F.concat(F.lit('"'), F.coalesce(F.col(x).cast("string"), F.lit("")), F.lit('"'))
    row = F.concat_ws(",", *[F.lit("9")] * 30, *map(quoted, columns))
    header = df.sparkSession.createDataFrame([(",".join(["Note"] * 30 + list(columns.values())),)], "line string")
    header.unionByName(df.select(row.alias("line"))).repartition(1).write.text(f"{folder}/source={source}/chain_id={chain_id}/{source}")


def test_folder_gives_the_donations_of_the_raw_tables(spark, tables_odd):
    raw, folder = RawTables(spark, tables_odd), shared_folder(spark)
    for source, table, columns in (("wrapper", raw.wrapper_txs, LONG), ("pool", raw.pool_calls, LONG), ("attestations", raw.attestations, RECORD)):
        for (chain_id,) in table.select("chain_id").distinct().collect():
            layout = SHORT if (source, chain_id) == ("wrapper", 324) else columns
            write_csv(table.where(F.col("chain_id") == chain_id), folder, source, chain_id, layout)
    stored = {x: getattr(raw, x) for x in ("bridge_responses", "bridge_corrections", "call_inputs", "call_receipts", "grant_rounds")}
    got = Counter(map(tuple, jobs.donations_from_downloads(spark, folder, stored).collect()))
    assert got and got == Counter(map(tuple, DonationWorkload(spark, tables_odd).combined.collect()))
