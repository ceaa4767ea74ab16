"""Components of long chains, rings and many small sets, with odd links."""

from stationflow.operators.components import connected_components


def test_long_chain_and_odd_links(spark):
    links = [(k, k + 1) for k in range(1, 400)] + [(1000, 1001), (1001, 1000), (1002, 1000), (2000, 2000), (None, 5), (7, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "src long, dst long")).collect()}
    assert got == {k: 1 for k in range(1, 401)} | {k: 1000 for k in (1000, 1001, 1002)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "src string, dst string")).collect() == []
