"""Which hashes are among very many wanted ones, told by a bitmap of fixed size.

The bitmap lets a few unwanted hashes through, more as it fills, and never
drops a wanted one. So rows can be thinned out where they are before an exact
join, in the same way at every size.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
#: Bytes of the pieces in which Spark's bitmap functions keep a bitmap.
PIECE = 4096


def _place(hashes: Column) -> Column:
    return F.pmod(hashes, F.lit(BITS)) + 1


def bitmap(wanted: DataFrame) -> np.ndarray:
    """The bitmap of a column of hashes, 16 MB."""
    place = _place(F.col(wanted.columns[0]))
    pieces = wanted.groupBy(F.bitmap_bucket_number(place).alias("n")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for n, piece in pieces.toLocalIterator():
        bits[(n - 1) * PIECE : n * PIECE] = np.frombuffer(piece, dtype=np.uint8)
    return bits


def among(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Whether each of ``hashes`` (64-bit) may be in the bitmap."""
    place = hashes.view(np.uint64) & np.uint64(BITS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def thinned(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` may be among the ``wanted`` hashes."""
    of = _place(F.col(wanted.columns[0]))
    maps = wanted.groupBy(F.bitmap_bucket_number(of).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(of)).alias("_bits"))
    # As whole numbers of eight bytes, the first byte being the highest.
    number = lambda i: F.conv(F.hex(F.substring("_bits", 8 * i + 1, F.lit(8))), 16, -10).cast("bigint")
    maps = maps.select("_bucket", F.transform(F.sequence(F.lit(0), F.lit(PIECE // 8 - 1)), number).alias("_map"))
    place = _place(F.col(column))
    bit = F.bitmap_bit_position(place)
    in_number = 8 * (7 - F.shiftright(bit, 3) % 8) + bit % 8
    is_set = F.getbit(F.element_at("_map", (F.shiftright(bit, 6) + 1).cast("int")), in_number.cast("int")) == 1
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(place) == F.col("_bucket")) & is_set, "left_semi")
