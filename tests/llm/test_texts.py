"""Batch-wise functions get all rows in order, a bounded part at a time."""

from airq.llm.texts import PART_BYTES, map_rows


def test_rows_come_in_small_batches(spark):
    docs = spark.range(0, 40, 1, 1).selectExpr("id", "repeat('x', IF(id = 7, 3, 1) * 1000 * 300) AS text")

    def sizes(batches):
        for batch in batches:
            yield {"id": batch.column(0), "size": [batch.nbytes] * batch.num_rows, "n": [len(t.as_py()) for t in batch.column(1)]}

    found = map_rows(docs, sizes, "id long, size long, n long").collect()
    assert [(r["id"], r["n"]) for r in found] == [(i, 900_000 if i == 7 else 300_000) for i in range(40)]
    assert max(r["size"] for r in found) < 2 * PART_BYTES


def test_a_row_longer_than_a_part_stays_whole(spark):
    docs = spark.range(0, 3, 1, 1).selectExpr(f"repeat('x', {PART_BYTES + 1}) AS text")
    found = map_rows(docs, lambda batches: ({"n": [len(t.as_py()) for t in b.column(0)]} for b in batches), "n long").collect()
    assert [r["n"] for r in found] == [PART_BYTES + 1] * 3
