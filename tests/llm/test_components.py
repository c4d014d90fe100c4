import random
from itertools import pairwise

from tallyhouse.llm import components as contraction
from tallyhouse.llm.workspace import store
from tests.comparing import collect_sorted_rows
from tests.frames import make_df
from tests.llm.corpora import components


def test_converges_in_few_passes_on_star_random_and_chain_graphs(spark, monkeypatch):
    rng, store_calls = random.Random(1), []
    edges = [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(150)]
    edges += [*pairwise(range(500)), *((999, n) for n in range(600, 700))]
    edges += pairwise(rng.sample(range(1000, 1060), 60))
    monkeypatch.setattr(
        contraction,
        "store",
        lambda *args, **kwargs: store_calls.append(1) or store(*args, **kwargs),
    )
    stored_edges = store(make_df(spark, "src bigint, dst bigint", edges), "links")
    actual = contraction.find_connected_components(stored_edges)
    expected = components({node for edge in edges for node in edge}, edges)
    assert collect_sorted_rows(actual) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )
    assert len(store_calls) < 30
