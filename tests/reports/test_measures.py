import pytest
from balcao.operators.measures import GrainError, Measure
from balcao.reports.measures import (
    BUYERS,
    PER_CUSTOMER,
    PER_HOUR,
    PER_PRODUCT,
    PER_SALE,
    REVENUE_PER_DAY,
    TICKET,
    UNITS,
)


@pytest.mark.parametrize(
    ("grain", "measure"),
    [
        (PER_HOUR, BUYERS),
        (PER_HOUR, Measure.sum_of("clientes_unicos")),
        (PER_PRODUCT, REVENUE_PER_DAY),
        (PER_PRODUCT, Measure.sum_of("ticket_medio")),
        (PER_CUSTOMER, Measure.mean_of("ticket_medio")),
        (PER_CUSTOMER, UNITS),
    ],
)
def test_rejects_measure_at_incompatible_grain(grain, measure):
    with pytest.raises(GrainError):
        grain.express(measure)
