"""Jobs and queries, organized into one package per domain.

Each package implements its logic as DataFrame transformations. Its ``queries`` module runs them
on the tables in a data directory, its ``steps`` module exposes the intermediate results of the
longer jobs, and its ``sql`` directory holds plain SQL reference implementations that the tests
compare the results against.
"""

QUERY_MODULES = (
    "omicweave.plans.graphs.queries",
    "omicweave.plans.graphs.steps",
    "omicweave.plans.intake.queries",
    "omicweave.plans.intake.steps",
    "omicweave.plans.integration.queries",
    "omicweave.plans.knowledge.queries",
    "omicweave.plans.metabolomics.queries",
    "omicweave.plans.metabolomics.steps",
    "omicweave.plans.proteomics.queries",
    "omicweave.plans.proteomics.steps",
    "omicweave.plans.reactions.queries",
)
