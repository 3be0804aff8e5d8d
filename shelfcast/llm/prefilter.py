"""Drop most rows that a join will not match, before their texts are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, 64 to a row: at most 65,536 rows are broadcast, about 1 MB.
BITS = 1 << 22


def likely_in(df: DataFrame, key: Column, others: DataFrame, other_key: Column) -> DataFrame:
    """Rows of ``df`` whose key may be in ``others``: none that is, is lost.

    A bitmap of hashed keys, of fixed size however many keys there are. A key
    that is not there passes with the share of bits set; the join that
    follows must still compare the keys.
    """
    place = F.pmod(F.xxhash64(other_key), F.lit(BITS))
    marks = others.select(F.shiftright(place, 6).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("_bit"))
    marks = marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    place = F.pmod(F.xxhash64(key), F.lit(BITS))
    hit = (F.shiftright(place, 6) == F.col("_word")) & (F.getbit("_bits", (place % 64).cast("int")) == 1)
    return df.join(F.broadcast(marks), hit, "left_semi")
