"""Fingerprints of documents by spot signatures, in DataFrame expressions only.

Common words such as "the" or "und" are spread evenly over running text and
rare in menus and lists. Each is an anchor: the next content words after it
form one signature, so that a fingerprint holds the text and little of what
surrounds it. Fingerprints are compared by the share of signatures they have
in common. Sets whose sizes are too far apart can't reach a wanted likeness
and are told apart by size alone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
COMMON_WORDS = """
a an and are as at be by for from has have he in is it of on or that the this to was were which with
als auch auf das dem den der des die ein eine er für im ist mit nicht sich sie und von zu
au ce dans de des du elle en est et il la le les ne par pas pour que qui sur un une
al como con del el ella es la las lo los más no para pero por se su sus una y
""".split()
#: Content words in a signature.
CHAIN_WORDS = 2

_ANCHOR = "\\x01"


def signatures(text: Column, chain_words: int = CHAIN_WORDS) -> Column:
    """The sorted set of a text's signatures, as 32-bit hashes.

    Case and everything but letters and digits are ignored. A text in which
    no anchor has enough words after it has one signature, of the whole text;
    null counts as empty.
    """
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    # Every word is followed by one blank; anchors become a sign that no word holds.
    marked = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), f"(?<= )(?:{'|'.join(sorted(set(COMMON_WORDS)))})(?= )", "\u0001")
    chains = F.regexp_extract_all(marked, F.lit(f"{_ANCHOR}(?=((?:[ {_ANCHOR}]++[^ {_ANCHOR}]++){{{chain_words}}}))"), F.lit(1))
    hashes = F.transform(chains, lambda c: F.hash(F.regexp_replace(c, f"[ {_ANCHOR}]+", " ")))
    return F.array_sort(F.array_distinct(F.when(F.size(hashes) > 0, hashes).otherwise(F.array(F.hash(F.trim(words))))))


def fingerprint(own: Column) -> Column:
    """A set of signatures as text: eight hexadecimal digits for each."""
    return F.array_join(F.transform(own, lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")


def likeness(left: Column, right: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures; 0 where their sizes rule out ``least``."""
    shared = F.size(F.array_intersect(left, right))
    most = F.least(F.size(left), F.size(right)) / F.greatest(F.size(left), F.size(right))
    return F.when(most < least, 0.0).otherwise(shared / (F.size(left) + F.size(right) - shared))
