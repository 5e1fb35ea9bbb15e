import random

from sunledger.llm.components import connected_components
from sunledger.llm.scratch import Scratch
from sunledger.session import ensure_checkpoint_dir
from sunledger.sources.files import glob_exists
from sunledger.sources.literals import create_local_dataframe
from tests.llm.graphs import find_connected_components


def test_components_handle_chains_stars_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (2**62, 70),
        (70, 2**62),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with Scratch(spark) as scratch:
        components_df = connected_components(
            create_local_dataframe(
                spark, [*edges, (80, 80), (81, None)], "a long, b long"
            ),
            scratch,
        )
        assert sorted(components_df.collect()) == sorted(expected.items())
    assert not glob_exists(spark, f"{ensure_checkpoint_dir(spark)}/scratch-*")
