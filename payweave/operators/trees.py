"""Nested documents from a described tree of blocks.

A tree says for every block which rows it shows, how they belong to the block
above, and what their fields are. The builder turns it into one aggregate and
one join per block, from the leaves up, so a document's parts are put together
where their keys meet and no block is read more than once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Block:
    """One kind of element in a document.

    ``fields`` names its values as SQL expressions over the columns of
    ``source``; ``criteria`` is a SQL condition on them. ``links`` maps columns of
    the source to the columns of the parent's source they must equal, all of them.
    The parent shows a repeating block as a list, in the order of its fields
    (nulls first). One that does not repeat has at most one row for each parent.
    """

    source: str
    fields: Mapping[str, str]
    links: Mapping[str, str] = field(default_factory=dict)
    criteria: str = "true"
    children: Mapping[str, Block] = field(default_factory=dict)
    repeats: bool = True


def _child(name: str) -> str:
    return f"_child_{name}"


def _values(block: Block) -> list[Column]:
    return [*(F.expr(value).alias(name) for name, value in block.fields.items()),
            *(F.col(_child(name)).alias(name) for name in block.children)]


def _empty(dtype: T.DataType) -> Column:
    """What stands for a block without rows: an empty list, or an element whose values are null or empty."""
    if isinstance(dtype, T.ArrayType):
        return F.array().cast(dtype)
    if isinstance(dtype, T.StructType):
        return F.struct(*[_empty(f.dataType).alias(f.name) for f in dtype])
    return F.lit(None).cast(dtype)


def _with_children(block: Block, sources: Mapping[str, DataFrame]) -> DataFrame:
    """The block's rows with a column for each of its children. A row without a match keeps an empty one."""
    rows = sources[block.source].where(block.criteria)
    for name, child in block.children.items():
        keys = [f"_{name}_key_{i}" for i in range(len(child.links))]
        linked = [F.expr(column).alias(key) for column, key in zip(child.links, keys)]
        found = _with_children(child, sources).select(*linked, F.struct(*_values(child)).alias(_child(name)))
        if child.repeats:
            found = found.groupBy(*keys).agg(F.sort_array(F.collect_list(_child(name))).alias(_child(name)))
        same = [F.expr(column) == F.col(key) for column, key in zip(child.links.values(), keys)]
        rows = rows.join(found, same, "left").drop(*keys).withColumn(
            _child(name), F.coalesce(_child(name), _empty(found.schema[_child(name)].dataType)))
    return rows


def build_documents(tree: Block, sources: Mapping[str, DataFrame]) -> DataFrame:
    """One document for each row of the tree's top block, with its fields and its children as nested columns.

    ``sources`` holds the frames that the blocks name. A child whose keys are null
    belongs to no parent.
    """
    return _with_children(tree, sources).select(*_values(tree))
