"""The document builder against documents put together in Python. All rows are made up for the test."""

from __future__ import annotations

from payweave.operators.trees import Block, build_documents

TREE = Block("orders", {"id": "id", "total": "paid + due"}, criteria="id > 0", children={
    "lines": Block("lines", {"item": "upper(item)"}, {"order_id": "id", "region": "area"}, "qty > 0", children={
        "notes": Block("notes", {"text": "text"}, {"line_id": "line_id"}),
        "price": Block("prices", {"amount": "amount"}, {"item": "item"}, repeats=False)}),
})


def test_nested_blocks_with_several_links(spark):
    sources = {
        "orders": spark.createDataFrame([(1, "N", 5, 6), (2, "S", 1, 1), (3, None, 0, 0), (-1, "N", 9, 9)],
                                        "id int, area string, paid int, due int"),
        "lines": spark.createDataFrame(
            [(1, "N", 10, "b", 1), (1, "N", 11, "a", 2), (1, "S", 12, "c", 1), (2, "N", 13, "d", 1), (1, "N", 14, "e", 0),
             (3, None, 15, "f", 1), (1, "N", 16, None, 1)], "order_id int, region string, line_id int, item string, qty int"),
        "notes": spark.createDataFrame([(10, "z"), (10, "y"), (10, None), (12, "x"), (None, "w")], "line_id int, text string"),
        "prices": spark.createDataFrame([("a", 7)], "item string, amount int"),
    }
    found = {r["id"]: r.asDict(recursive=True) for r in build_documents(TREE, sources).collect()}
    empty = {"amount": None}
    assert found == {
        1: {"id": 1, "total": 11, "lines": [
            {"item": None, "notes": [], "price": empty}, {"item": "A", "notes": [], "price": {"amount": 7}},
            {"item": "B", "notes": [{"text": None}, {"text": "y"}, {"text": "z"}], "price": empty}]},
        2: {"id": 2, "total": 2, "lines": []}, 3: {"id": 3, "total": 0, "lines": []}}
