from collections import Counter, defaultdict

from omicweave.llm.heavy_hitters import find_frequent_keys
from omicweave.llm.tasks import deal_tiles


def test_bounded_tiles_pair_each_probe_with_each_row_in_its_group_once(spark):
    df = spark.range(330).selectExpr(
        "id", "IF(id < 300, 0, id DIV 3) AS key", "id % 3 = 0 AS probes"
    )
    tiles = defaultdict(list)
    for row in deal_tiles(df, "key", "id", "1", 25).collect():
        tiles[row.key, row.tile].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for tile in tiles.values()
        for a in tile
        for b in tile
        if a.probes and b.probed
    )
    input_rows = df.collect()
    assert pair_counts == Counter(
        (a.id, b.id)
        for a in input_rows
        for b in input_rows
        if a.probes and a.key == b.key
    )
    assert max(map(len, tiles.values())) < 80


def test_finds_frequent_keys_among_many_rare_keys(spark):
    keys = spark.range(0, 30_000, 1, 7).selectExpr(
        "IF(id % 3 = 0, -1, IF(id < 6000, -2, id)) AS key"
    )
    assert {row.key for row in find_frequent_keys(keys, 16).collect()} == {-1, -2}
