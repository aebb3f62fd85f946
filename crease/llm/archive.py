"""Fixity audit of WARC archives: find corrupt records by comparing hash trees of two replicas.

Each record is hashed once. Records are grouped into ranges of their file's
offsets, ranges into wider ranges, and each node's hash covers its children in
order, up to one root for a file. The audit compares roots and goes down only
where they differ, so intact files cost one comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.storage import materialize

#: Bytes in a range of the lowest level, and ranges in one of the next level, as powers of two.
RANGE_BITS, FANOUT_BITS = 16, 4
#: Bytes in one archive file, about.
FILE_BYTES = 1 << 26


def response_record(record_id: Column, url: Column, body: Column) -> Column:
    """A WARC response record; NULL parts are empty."""
    body = F.coalesce(body, F.lit(""))
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")), F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"),
    )
    return F.concat(head, F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))


def laid_out(pages: DataFrame) -> DataFrame:
    """``file``, ``offset``, ``page_id`` and ``record`` of ``pages`` (``page_id``, ``url``, ``html``) as WARC files.

    Pages are dealt to files of about 64 MB by their id and lie there in its order.
    """
    rows = pages.select("page_id", response_record(F.col("page_id"), F.col("url"), F.col("html")).alias("record"))
    size = F.octet_length("record").cast("bigint")
    files = 1 + (rows.agg(F.sum(size)).first()[0] or 0) // FILE_BYTES
    rows = rows.withColumn("file", F.pmod(F.xxhash64("page_id"), F.lit(files)))
    before = Window.partitionBy("file").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum(size).over(before), F.lit(0)).alias("offset"), "page_id", "record")


def record_hashes(records: DataFrame) -> DataFrame:
    """The leaves of a replica's trees: ``file``, ``at`` (the offset) and ``hash``; repeated rows count once."""
    return records.select("file", F.col("offset").alias("at"), F.sha2("record", 256).alias("hash")).distinct()


def parents(nodes: DataFrame, bits: int) -> DataFrame:
    """The nodes above ``nodes``: one for each range of ``2 ** bits`` places."""
    child = F.struct("at", "hash")
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(child)), lambda c: F.concat(c["at"].cast("string"), F.lit(" "), c["hash"])), "\n")
    return nodes.groupBy("file", F.shiftright("at", bits).alias("at")).agg(F.sha2(joined, 256).alias("hash"))


def differing_records(one: DataFrame, other: DataFrame) -> DataFrame:
    """Records that two replicas (``file``, ``offset``, ``record``) don't hold alike.

    Returns ``file``, ``offset``, the record's hash in each replica
    (``one_hash``, ``other_hash``; NULL where it is missing) and ``status``:
    ``changed``, ``missing`` (from the other) or ``added``. Two different
    records at one offset are reported one by one. Rows without a file or an
    offset can't be located and are left out; a NULL record is hashed as empty.
    """
    trees, most = [], 0
    for replica in (one, other):
        located = replica.where("file IS NOT NULL AND offset IS NOT NULL").select("file", "offset", F.coalesce("record", F.lit("")).alias("record"))
        trees.append([materialize(record_hashes(located))])
        most = max(most, trees[-1][0].agg(F.max("at")).first()[0] or 0)
    bits = [RANGE_BITS]
    while most >> sum(bits):
        bits.append(FANOUT_BITS)
    for tree in trees:
        for b in bits:
            tree.append(materialize(parents(tree[-1], b)))

    differ = None
    for level in reversed(range(len(bits) + 1)):
        sides = [tree[level] for tree in trees]
        if differ is not None:  # go down from the differing ranges alone
            above = [F.col("file"), F.shiftright("at", bits[level]).alias("_above")]
            wanted = differ.select("file", F.col("at").alias("_above")).distinct()
            sides = [s.select("*", above[1]).join(wanted, ["file", "_above"], "left_semi").drop("_above") for s in sides]
        a, b = sides[0].withColumnRenamed("hash", "one_hash"), sides[1].withColumnRenamed("hash", "other_hash")
        same = a.join(b, (a["file"] == b["file"]) & (a["at"] == b["at"]) & (a["one_hash"] == b["other_hash"]), "left_anti")
        back = b.join(a, (a["file"] == b["file"]) & (a["at"] == b["at"]) & (a["one_hash"] == b["other_hash"]), "left_anti")
        differ = materialize(same.join(back, ["file", "at"], "full"))
    status = F.when(F.col("other_hash").isNull(), "missing").when(F.col("one_hash").isNull(), "added").otherwise("changed")
    return differ.select("file", F.col("at").alias("offset"), "one_hash", "other_hash", status.alias("status"))
