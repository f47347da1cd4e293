"""Reference SQL for the expected results of the exact analyses under the default settings."""

from grossup.plans.estimation_sql import BUSINESS_BASE, ranked_returns
from grossup.plans.imputation_sql import HAS_USABLE_MARKER
from grossup.plans.plain_sql import IS_CLEAR_STATUS, IS_SAMPLED_RETURN, build_query
from grossup.plans.staging_sql import STAGING_CTES

IMPUTATION_SHARE = build_query(
    BUSINESS_BASE,
    f"""SELECT *, spend / nullif(sum(spend) OVER (PARTITION BY pg_alpha), 0) AS share
        FROM (SELECT pg_alpha, imp_marker, count(*) AS row_count, count(DISTINCT reference) AS unit_count,
                     sum(i.q211 * a_weight) AS spend
              FROM imputed i JOIN weighted USING (reference)
              WHERE {HAS_USABLE_MARKER} AND i.instance > 0 AND i.q211 > 0 AND i.q604 IS DISTINCT FROM 'No' GROUP BY ALL)""",
)

TOP_CONTRIBUTORS = build_query(
    BUSINESS_BASE,
    """SELECT itl1, pg_alpha,
              CAST(row_number() OVER (cell ORDER BY spend DESC, wowenterprisereference NULLS LAST) AS INT)
                  AS contributor_rank,
              wowenterprisereference, spend, spend / nullif(sum(spend) OVER cell, 0) AS share,
              count(*) OVER cell AS contributor_count
       FROM (SELECT itl1, pg_alpha, wowenterprisereference, sum(q211) AS spend
             FROM base WHERE itl1 || pg_alpha IS NOT NULL GROUP BY ALL)
       WINDOW cell AS (PARTITION BY itl1, pg_alpha) QUALIFY contributor_rank <= 3""",
)


def _clear_spend_sql(source_table: str) -> str:
    return f"SELECT cellnumber, reference, sum(coalesce(q211, q709, 0)) AS spend FROM {source_table} WHERE {IS_CLEAR_STATUS} GROUP BY ALL"


LATE_RETURN_REVISIONS = build_query(
    {
        **STAGING_CTES,
        "o": _clear_spend_sql("frozen_responses"),
        "n": _clear_spend_sql("staged"),
    },
    """SELECT coalesce(o.cellnumber, n.cellnumber) AS cellnumber,
              count(o.reference) AS old_units, count(n.reference) AS new_units,
              coalesce(sum(o.spend), 0) AS old_spend, coalesce(sum(n.spend), 0) AS new_spend,
              coalesce(sum(n.spend) FILTER (o.reference IS NULL), 0) AS entered_spend,
              coalesce(sum(o.spend) FILTER (n.reference IS NULL), 0) AS left_spend,
              coalesce(sum(n.spend - o.spend), 0) AS revised_spend
       FROM o FULL JOIN n ON o.reference = n.reference AND o.cellnumber IS NOT DISTINCT FROM n.cellnumber
       GROUP BY 1""",
)

OUTLIER_CLIP_SENSITIVITY = build_query(
    {
        "returns": f"""FROM frozen_responses JOIN cell_universe ON cell_no = cellnumber
                       WHERE {IS_SAMPLED_RETURN} AND formtype = '0006'""",
        "ranked": ranked_returns("returns"),
        "clips": "SELECT *, unnest([0, 5]) AS lower_percent FROM (SELECT unnest([0, 1, 2, 5, 10]) AS upper_percent)",
        "judged": """
            SELECT *, EXISTS (
                FROM ranked WHERE ranked.reference = r.reference
                AND (eligible_count - value_rank < (eligible_count * upper_percent + 50) // 100
                     OR value_rank <= (eligible_count * lower_percent + 50) // 100)) AS outlier
            FROM (SELECT *, unnest([0, 5]) AS lower_percent
                  FROM (SELECT *, unnest([0, 1, 2, 5, 10]) AS upper_percent FROM returns)) r""",
        "grossed": """
            SELECT *, count(*) FILTER (outlier) OVER cell AS o,
                   CASE WHEN outlier THEN 1 ELSE (uni_count - o) / (count(*) OVER cell - o) END AS weight
            FROM judged WINDOW cell AS (PARTITION BY upper_percent, lower_percent, cellnumber)""",
    },
    """SELECT upper_percent, lower_percent, count(*) FILTER (outlier) AS outlier_units,
              coalesce(sum(weight * q709), 0) AS estimated_spend
       FROM clips LEFT JOIN grossed USING (upper_percent, lower_percent) GROUP BY ALL""",
)
