"""Document fingerprints: a Merkle tree over the sections and paragraphs of a text.

A paragraph is a line with its line end, a section a run of paragraphs up to a
blank line. A paragraph's digest is the SHA-256 of its text, a section's that of
its paragraphs' digests, and the root's that of the sections' digests. Equal
roots mean equal texts. Where roots differ, only branches with different digests
need a look, down to the paragraph where an edit begins. Beside the tree stand
short marks of its nodes and of the text's phrases, so that a text with half a
paragraph changed still resembles its original.

All columns are built-in expressions, linear in the length of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_ENDS = r"(?<=\n\r?\n)(?!\r?\n)"
PARAGRAPH_ENDS = r"(?<=\n)"
#: A phrase ends after punctuation, or after a word that ends in every other letter: two words on average.
PHRASE_ENDS = r"(?<=[\p{Punct}acegikmoqsuwy]\s)|(?<=[\u3001\u3002\uFF01\uFF0C\uFF1F])"


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts.digest, ""), 256)


def text_tree(text: Column) -> Column:
    """struct(digest, sections(digest, n_chars, paragraphs(digest, n_chars))) of a text.

    The pieces of a text joined again give the text, so the tree covers every
    character. A null text counts as empty; it has one section with one empty
    paragraph.
    """
    def paragraph(piece: Column) -> Column:
        return F.struct(F.sha2(piece, 256).alias("digest"), F.length(piece).alias("n_chars"))

    def section(paragraphs: Column) -> Column:
        return F.struct(_digest(paragraphs).alias("digest"), _n_chars(paragraphs).alias("n_chars"),
                        paragraphs.alias("paragraphs"))

    pieces = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_ENDS),
                         lambda s: F.transform(F.split(s, PARAGRAPH_ENDS), paragraph))
    return F.transform(F.array(F.transform(pieces, section)),
                       lambda s: F.struct(_digest(s).alias("digest"), s.alias("sections")))[0]


def _n_chars(nodes: Column) -> Column:
    return F.aggregate(nodes, F.lit(0), lambda total, x: total + x.n_chars)


def tree_marks(tree: Column, text: Column) -> Column:
    """A 32-bit mark of every node of a tree and every phrase of its text, each once."""
    digests = F.concat(F.array(tree.digest), tree.sections.digest, F.flatten(tree.sections.paragraphs).digest)
    phrases = F.split(F.coalesce(text, F.lit("")), PHRASE_ENDS)
    return F.array_distinct(F.transform(F.concat(digests, phrases), lambda x: F.hash(x)))


def likeness(marks: Column, other: Column) -> Column:
    """Twice the marks that two trees share by the marks of both: 1 for equal texts, 0 without a common phrase."""
    return 2.0 * F.size(F.array_intersect(marks, other)) / (F.size(marks) + F.size(other))


def _equal_nodes(nodes: Column, other: Column) -> Column:
    """How many nodes at the start of both lists have equal digests."""
    same = F.zip_with(nodes.digest, other.digest, lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, False)
    return F.when(first == 0, F.size(same)).otherwise(first - 1).cast("int")


def _equal_chars(nodes: Column, other: Column, within: str | None) -> Column:
    """Characters before the first branch that differs, followed down to its paragraphs."""
    at = _equal_nodes(nodes, other)
    chars = _n_chars(F.slice(nodes, 1, at))
    if within is None:
        return chars
    inner = [F.coalesce(F.try_element_at(side, at + 1)[within], F.array()) for side in (nodes, other)]
    return chars + _equal_chars(*inner, None)


def edit_start(tree: Column, other: Column) -> Column:
    """Where the first paragraph begins, in characters of the first text, that the two texts do not share.

    Null for equal texts. Only branches with different digests are compared.
    """
    return F.when(tree.digest != other.digest, _equal_chars(tree.sections, other.sections, "paragraphs"))


def with_fingerprints(docs: DataFrame, text: str = "text", tree: str = "tree", marks: str = "marks") -> DataFrame:
    """All rows and columns with the tree of each text and its marks; columns of these names are replaced.

    Null texts count as empty, equal texts get equal trees, repeated rows stay,
    and an empty table gives an empty one.
    """
    return docs.withColumn(tree, text_tree(F.col(text))).withColumn(marks, tree_marks(F.col(tree), F.col(text)))
