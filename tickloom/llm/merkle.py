"""Merkle tree document fingerprints, using only built-in Spark functions.

The root hashes a text's sections, each section hashes its paragraphs, and each paragraph hashes its
sentences. A paragraph is one line. A section ends after a blank line or a paragraph whose hash is
below a threshold. Boundaries are therefore content-defined, so an insertion changes only its branch.

The tree schema is `struct<root, sections: array<struct<hash, paragraphs: array<struct<hash, number,
sentences: array<hash>>>>>>`. Hashes are hex-encoded SHA-256, and `number` is the 0-based line number.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTENCE_DELIMITER = ". "
# A paragraph ends its section if its hash sorts below this value (one in eight on average).
_SECTION_BOUNDARY_THRESHOLD = "2"


def build_merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree. Roots match if and only if texts do; null is treated as empty."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return _let(
        _let(F.transform(lines, _build_paragraph_node), _build_section_nodes), _root
    )


def get_paragraphs(tree: Column) -> Column:
    """Return the paragraph nodes of all sections, in order."""
    return F.flatten(tree["sections"]["paragraphs"])


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct leaves, from 0 to 1."""
    left_leaves, right_leaves = (
        F.flatten(get_paragraphs(tree)["sentences"]) for tree in (left, right)
    )
    similarity = _let(
        F.size(F.array_intersect(left_leaves, right_leaves)),
        lambda num_shared: 2
        * num_shared
        / (num_shared + F.size(F.array_union(left_leaves, right_leaves))),
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def find_first_changed_paragraph(left: Column, right: Column) -> Column:
    """Return the number of the first paragraph where two trees differ, or null if they are equal.

    Only the first differing section is traversed.
    """

    def find_in_section(section_idx: Column) -> Column:
        left_paragraphs, right_paragraphs = (
            F.get(tree["sections"], section_idx)["paragraphs"] for tree in (left, right)
        )
        start = F.coalesce(
            F.get(left_paragraphs, 0)["number"], F.get(right_paragraphs, 0)["number"]
        )
        return start + F.coalesce(
            _find_first_mismatch(left_paragraphs, right_paragraphs), F.lit(0)
        )

    section_idx = _find_first_mismatch(left["sections"], right["sections"])
    return F.when(left["root"] != right["root"], _let(section_idx, find_in_section))


def diff_paragraphs(
    before: DataFrame, after: DataFrame, id_col: str = "doc_id", tree_col: str = "tree"
) -> DataFrame:
    """Find the paragraphs added or removed between two stored versions of each document.

    Returns `id_col`, `change` (`removed` or `added`), and the `section` and `paragraph` numbers in
    the version containing the paragraph. Only differing roots are expanded, and within them only
    sections missing from the other version, so a section that only moved is not reported.

    A document missing from one side is reported as entirely removed or added. Rows with a null id or
    tree are dropped, duplicate rows count once, and other columns are ignored.
    """
    old, new = (
        df.select(df[id_col].alias("id"), df[tree_col].alias("tree"))
        .dropna()
        .selectExpr("id", "tree.root AS hash", "tree.sections")
        for df in (before, after)
    )
    for explode_children in (_explode_sections, _explode_paragraphs):
        old, new = explode_children(_find_unmatched_nodes(old, new)), explode_children(
            _find_unmatched_nodes(new, old)
        )
    removed = _find_unmatched_nodes(old, new).withColumn("change", F.lit("removed"))
    added = _find_unmatched_nodes(new, old).withColumn("change", F.lit("added"))
    output_cols = [
        F.col("id").alias(id_col),
        "change",
        "section",
        F.col("number").alias("paragraph"),
    ]
    return removed.union(added).select(*output_cols).distinct()


def _find_unmatched_nodes(nodes: DataFrame, other_nodes: DataFrame) -> DataFrame:
    return nodes.join(
        other_nodes.select("id", "hash").distinct(), ["id", "hash"], "anti"
    )


def _explode_sections(roots: DataFrame) -> DataFrame:
    sections = roots.select("id", F.posexplode("sections").alias("section", "node"))
    return sections.select("id", "section", "node.*")


def _explode_paragraphs(sections: DataFrame) -> DataFrame:
    return sections.select("id", "section", F.inline("paragraphs")).drop("sentences")


def _build_paragraph_node(line: Column, number: Column) -> Column:
    """Build a paragraph node. Lines have no newlines, so one can delimit sentences without a regex."""
    sentences = F.split(F.replace(line, F.lit(_SENTENCE_DELIMITER), F.lit(".\n")), "\n")
    return _let(
        F.transform(sentences, _hash_leaf),
        lambda leaves: F.struct(
            _hash_parent("paragraph", leaves).alias("hash"),
            number.alias("number"),
            leaves.alias("sentences"),
        ),
    )


def _build_section_nodes(nodes: Column) -> Column:
    blank_line_hash = _hash_parent("paragraph", F.array(_hash_leaf(F.lit(""))))

    def is_section_end(node: Column) -> Column:
        is_last = node["number"] == F.size(nodes) - 1
        return (
            (node["hash"] < _SECTION_BOUNDARY_THRESHOLD)
            | (node["hash"] == blank_line_hash)
            | is_last
        )

    def build_section(previous_end: Column, end: Column) -> Column:
        line_numbers = F.sequence(F.coalesce(previous_end + 1, F.lit(0)), end)
        return _let(
            F.transform(line_numbers, lambda number: F.get(nodes, number)),
            lambda paragraphs: F.struct(
                _hash_parent("section", paragraphs["hash"]).alias("hash"),
                paragraphs.alias("paragraphs"),
            ),
        )

    return _let(
        F.filter(nodes, is_section_end)["number"],
        lambda ends: F.transform(
            ends, lambda end, index: build_section(F.get(ends, index - 1), end)
        ),
    )


def _root(sections: Column) -> Column:
    return F.struct(
        _hash_parent("root", sections["hash"]).alias("root"), sections.alias("sections")
    )


def _hash_leaf(sentence: Column) -> Column:
    return F.sha2(sentence, 256)


def _hash_parent(level: str, children: Column) -> Column:
    """Hash a parent node. The level and newlines (never in a sentence) provide domain separation."""
    return F.sha2(F.concat_ws("\n", F.lit(level), children), 256)


def _find_first_mismatch(nodes: Column, other_nodes: Column) -> Column:
    matches = F.zip_with(
        nodes["hash"], other_nodes["hash"], lambda left, right: left.eqNullSafe(right)
    )
    return (F.array_position(matches, False) - 1).cast("int")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]
