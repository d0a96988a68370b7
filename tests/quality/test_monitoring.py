from datetime import date

from balcao.quality.monitoring import quality_alerts
from tests.support.frames import collect_by_key
from tests.support.shop import quote, sale


def test_alerts_fire_at_threshold_or_on_rate_increase_and_are_idempotent(
    spark, warehouse, exports
):
    sales = [
        sale(
            f"{day}-{n}", f"2026-01-0{day} 12:00", product="p1" if n else "unregistered"
        )
        for day, count in ((1, 100), (2, 101))
        for n in range(count)
    ]
    quotes = [
        quote(
            "p1", f"{day}-{n}", 10.0 if n < suspect_count else 100.0, f"2026-01-0{day}"
        )
        for day, suspect_count, count in ((1, 1, 3), (2, 2, 6), (5, 1, 2))
        for n in range(count)
    ]
    export_dir = exports(vendas=sales, preco_competidores=quotes)
    for _ in range(2):
        alerts_df = quality_alerts(spark, export_dir, warehouse)
    assert alerts_df.count() == 5
    assert collect_by_key(alerts_df.filter("alerta"), "regra", "data") == {
        "produto_cadastrado": date(2026, 1, 1),
        "preco_plausivel": date(2026, 1, 5),
    }
