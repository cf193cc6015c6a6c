import pytest

from cdcmart.models.catalog import MODELS, with_upstream
from cdcmart.models.lineage import LINEAGES
from cdcmart.sources.feed import SCHEMAS


def test_models_are_in_dependency_order():
    available = set(SCHEMAS)
    for model in MODELS.values():
        assert set(model.inputs) <= available
        available.add(model.name)
    assert len(MODELS) == 16


def test_with_upstream_returns_tables_in_dependency_order():
    names = with_upstream(["customer_first_tx"])
    assert names == [
        "base_pos_ticket",
        "customer_first_tx_timestamp",
        "customer_first_tx",
    ]


@pytest.mark.parametrize(
    "name", [name for name, model in MODELS.items() if model.layer != "bronze"]
)
def test_lineage_matches_model_inputs(name):
    def get_joined_tables(joins):
        return [
            table
            for join in joins
            for table in (join.table, *get_joined_tables(join.joins))
        ]

    assert sorted(
        [LINEAGES[name].source, *get_joined_tables(LINEAGES[name].joins)]
    ) == sorted(MODELS[name].inputs)
