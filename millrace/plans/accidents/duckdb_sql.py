"""DuckDB reference SQL for the expected results of the accident queries on the raw tables."""

from millrace.plans.duckdb_terms import union_reports

ACCIDENT_DATE = (
    "CASE WHEN an BETWEEN 1 AND 9999 THEN try(make_date(an, mois, jour)) END"
)

_DEDUPLICATED_CTES = """
WITH scenes AS (SELECT DISTINCT * FROM accidents),
    vehicles AS (SELECT DISTINCT * FROM accident_vehicles),
    persons AS (SELECT DISTINCT * FROM accident_persons)"""

PERSON_FACTS = f"""{_DEDUPLICATED_CTES}
SELECT id_usager, num_acc, id_vehicule, catu, grav, an_nais, an, dep, atm, catv,
    (SELECT min(catr) FROM accident_places road WHERE road.num_acc = persons.num_acc) AS catr
FROM persons JOIN scenes USING (num_acc) LEFT JOIN vehicles USING (num_acc, id_vehicule)"""

ACCIDENT_DOCUMENTS = f"""{_DEDUPLICATED_CTES}
SELECT num_acc, dep, atm, adr,
    (SELECT coalesce(list(struct_pack(id_vehicule, catv) ORDER BY id_vehicule), [])
     FROM vehicles WHERE vehicles.num_acc = scenes.num_acc) AS vehicles,
    (SELECT coalesce(list(struct_pack(id_usager, id_vehicule, grav) ORDER BY id_usager), [])
     FROM persons WHERE persons.num_acc = scenes.num_acc) AS persons
FROM scenes"""

SEVERITY_BY_WEATHER = f"""{_DEDUPLICATED_CTES}
SELECT atm, count(*) FILTER (grav = 1) AS n_unhurt, count(*) FILTER (grav = 2) AS n_killed,
    count(*) FILTER (grav = 3) AS n_hospitalised, count(*) FILTER (grav = 4) AS n_slightly_hurt,
    count(*) - count(*) FILTER (grav BETWEEN 1 AND 4) AS n_unknown, count(*) AS n_persons
FROM persons JOIN scenes USING (num_acc) GROUP BY atm"""

BY_WEEKDAY_AND_HOUR = f"""{_DEDUPLICATED_CTES}
SELECT (dayofweek({ACCIDENT_DATE}) + 1)::INT AS accident_weekday,
    CASE WHEN regexp_full_match(hrmn, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN hrmn[1:2]::INT END
        AS accident_hour,
    count(*) AS n_accidents
FROM scenes GROUP BY ALL"""

YEARLY_TREND = f"""{_DEDUPLICATED_CTES}, years AS (
    SELECT an, count(DISTINCT num_acc) AS n_accidents, count(*) FILTER (grav = 2) AS n_killed
    FROM scenes LEFT JOIN persons USING (num_acc) WHERE an IS NOT NULL GROUP BY an
)
SELECT this.*, 100 * (this.n_accidents - previous.n_accidents) / previous.n_accidents AS change_pct
FROM years this LEFT JOIN years previous ON previous.an = this.an - 1"""

DEPARTMENT_RANKING = f"""{_DEDUPLICATED_CTES}
SELECT dep, count(DISTINCT num_acc) AS n_accidents, count(id_usager) AS n_persons,
    count(*) FILTER (grav = 2) AS n_killed,
    rank() OVER (ORDER BY count(DISTINCT num_acc) DESC)::INT AS accident_rank
FROM scenes LEFT JOIN persons USING (num_acc) WHERE dep IS NOT NULL GROUP BY dep"""

ROAD_USER_PROFILE = f"""{_DEDUPLICATED_CTES}
SELECT CASE WHEN age >= 65 THEN '65+' WHEN age >= 45 THEN '45-64' WHEN age >= 25 THEN '25-44'
        WHEN age >= 18 THEN '18-24' WHEN age >= 0 THEN '0-17' ELSE 'unknown' END AS age_band,
    catu, count(*) AS n_persons, count(*) FILTER (grav = 2) AS n_killed
FROM (SELECT *, an - an_nais AS age FROM persons JOIN scenes USING (num_acc)) GROUP BY ALL"""

COMBINED_REPORTS = union_reports(
    {
        "accident_severity_by_weather": SEVERITY_BY_WEATHER,
        "accidents_by_hour_weekday": BY_WEEKDAY_AND_HOUR,
        "accidents_yearly_trend": YEARLY_TREND,
        "accident_department_ranking": DEPARTMENT_RANKING.replace(
            "dep IS NOT NULL", "dep <> ''"
        ),
        "road_user_profile": ROAD_USER_PROFILE,
    },
    """atm, accident_weekday, accident_hour, an, dep, age_band, catu, n_accidents, n_persons,
    n_unhurt, n_killed, n_hospitalised, n_slightly_hurt, n_unknown, change_pct, accident_rank""",
)
