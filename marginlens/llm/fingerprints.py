"""Document fingerprints from closed syncmers over words.

A k-mer of words is kept if the smallest hash among its words is that of the
first or the last one.  Whether it is kept depends on its own words alone, so an
edit elsewhere never moves the anchors, and two documents keep the same k-mers
of every passage they share.  Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Long unbroken text, as in scripts without spaces, is read in stretches of 8 characters.
UNIT = r"[^\x20\x09-\x0D]{1,8}"


def bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column, k: int = 4) -> Column:
    """The closed syncmers of a text: an array of (at, anchor), word position and 64-bit hash, in text order.

    A text of fewer than ``k`` words has one anchor for all of them, one without words none.
    """

    def of(hashes: Column) -> Column:
        n = F.size(hashes)

        def one(first: Column, i: Column) -> Column:
            window = [first, *[F.get(hashes, i + j) for j in range(1, k)]]
            kept = (i <= n - k) & F.least(*window).isin(first, window[-1])
            return F.when(kept, F.struct(i.alias("at"), F.xxhash64(*window).alias("anchor")))

        short = F.array(F.struct(F.lit(0).alias("at"), F.xxhash64(hashes).alias("anchor")))
        found = F.filter(F.transform(hashes, one), lambda a: a.isNotNull())
        return F.when(n >= k, found).when(n > 0, short).otherwise(F.filter(short, lambda a: F.lit(False)))

    units = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(UNIT), F.lit(0))
    return bind(F.transform(units, lambda u: F.xxhash64(u)), of)


def fingerprint(text: Column, k: int = 4) -> Column:
    """All anchors of a text with their positions, in text order (null: as empty).

    Equal texts have equal fingerprints, and every passage is represented however
    long the text is.
    """
    return anchors(text, k)


def likeness(a: Column, b: Column) -> Column:
    """Share of anchors of two fingerprints that match by position: 2 * matched / (both sums), from 0 to 1.

    An anchor stands where a text holds it first.  It matches if both texts hold
    it, and in both behind the common anchor before it, so a moved passage costs
    one match and words that meet by chance count little.  Two empty fingerprints
    are alike.
    """

    def placed(print_: Column, side: int) -> Column:
        return F.transform(print_, lambda x: F.struct(x["anchor"].alias("anchor"), F.lit(side).alias("side"), x["at"].alias("at")))

    def first(every: Column) -> Column:
        def new(x: Column, i: Column) -> Column:
            before = F.get(every, i - 1)
            return (i == 0) | (before["anchor"] != x["anchor"]) | (before["side"] != x["side"])

        return F.filter(every, new)

    def common(firsts: Column) -> Column:
        def pair(x: Column, i: Column) -> Column:
            after = F.get(firsts, i + 1)
            return F.when(after["anchor"] == x["anchor"], F.struct(x["at"].alias("a"), after["at"].alias("b")))

        return F.sort_array(F.filter(F.transform(firsts, pair), lambda p: p.isNotNull()))

    def share(firsts: Column) -> Column:
        def in_order(pairs: Column) -> Column:
            return F.size(F.filter(pairs, lambda p, i: (i == 0) | (F.get(pairs, i - 1)["b"] < p["b"])))

        return F.when(F.size(firsts) == 0, 1.0).otherwise(2.0 * bind(common(firsts), in_order) / F.size(firsts))

    every = F.sort_array(F.concat(placed(a, 0), placed(b, 1)))
    return bind(bind(every, first), share)


def as_text(print_: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits: 16 for each anchor and 8 for its position."""

    def digits(x: Column) -> Column:
        return F.concat(F.lpad(F.hex(x["anchor"]), 16, "0"), F.lpad(F.hex(x["at"]), 8, "0"))

    return F.array_join(F.transform(print_, digits), "")
