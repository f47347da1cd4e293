"""Reference SQL for the end-to-end runs under the default settings."""

from grossup.plans.estimation_sql import NONPROFIT_BASE
from grossup.plans.imputation_sql import HAS_USABLE_MARKER
from grossup.plans.plain_sql import VALUES, round_half_even_sql, build_query
from grossup.plans.publication_sql import PUBLICATION_CTES

BUSINESS_ESTIMATE = build_query(
    {
        **PUBLICATION_CTES,
        "totals": f"""
            SELECT 'estimated' AS name, sum(i.q211 * a_weight) AS amount
            FROM imputed i JOIN weighted USING (reference) WHERE {HAS_USABLE_MARKER}
            UNION ALL SELECT 'apportioned', sum(a.q211 * a_weight) FROM apportioned a JOIN weighted USING (reference)
            UNION ALL SELECT 'gb', sum(q211) FROM base
            UNION ALL SELECT 'gb_by_product', sum(q211) FROM base WHERE pg_alpha IS NOT NULL
            UNION ALL SELECT 'gb_by_industry', sum(q211) FROM base WHERE rusic IS NOT NULL
            UNION ALL SELECT 'gb_by_region', sum(q211) FROM base WHERE itl1 || itl2 IS NOT NULL
            UNION ALL SELECT 'uk', sum(q211) FROM united
            UNION ALL SELECT 'uk_by_product', sum(q211) FROM united WHERE pg_alpha IS NOT NULL
            UNION ALL SELECT 'uk_by_region', sum(q211) FROM united WHERE itl1 || itl2 IS NOT NULL""",
    },
    f"SELECT name, coalesce({round_half_even_sql('amount')}, 0) AS total FROM totals",
)

NONPROFIT_ESTIMATE = build_query(
    NONPROFIT_BASE,
    f"SELECT reference, instance, q200, pg_alpha, pg_numeric, postcode, itl, q602, itl2, itl1, {VALUES} FROM base",
)
