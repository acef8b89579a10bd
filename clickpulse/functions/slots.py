"""Visitor slots: the one-hash visitor bitmap of the hourly visitor count.

The slot of a user id is a polynomial hash of its decimal text (a leading '-' for negative ids):
``h = 0``, then ``h = (h * 61 + code(c)) mod 2^29`` for each character. Reducing at every step is
exact for a power-of-two bitmap size and keeps the arithmetic within 64 bits. A slot ``s`` lives in
bucket ``s div 32768`` at bit ``s mod 32768``; a bucket is a 4096-byte bitmap whose bit ``b`` is
byte ``b div 8``, value ``2^(b mod 8)``, which is the layout of Spark's bitmap aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_SEED = 61
SLOT_BITS = 29
BUCKET_BITS = 32768  # bits per stored bitmap bucket (4096 bytes)


def visitor_slot(user_id: str | Column, seed: int = SLOT_SEED, bits: int = SLOT_BITS) -> Column:
    """Slot of a user id in a ``2^bits``-bit bitmap; null for a null id."""
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    mask = (1 << bits) - 1
    chars = F.split(uid.cast("string"), "")
    return F.aggregate(
        chars,
        F.lit(0).cast("long"),
        lambda h, c: (h * F.lit(seed) + F.ascii(c).cast("long")).bitwiseAND(F.lit(mask)),
    )


def slot_bucket(slot: str | Column) -> Column:
    s = F.col(slot) if isinstance(slot, str) else slot
    return F.call_function("div", s, F.lit(BUCKET_BITS)).cast("int")


def slot_bit(slot: str | Column) -> Column:
    s = F.col(slot) if isinstance(slot, str) else slot
    return F.pmod(s, F.lit(BUCKET_BITS))
