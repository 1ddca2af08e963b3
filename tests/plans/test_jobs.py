"""End-to-end job tests. All input files, including malformed records, are synthetic."""

import gzip
import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from millrace import cli
from millrace.operators.cleaning import MissingColumnError
from millrace.plans import catalog
from millrace.plans.accidents import job as accidents
from millrace.plans.property_sales import job as property_sales
from millrace.plans.ratings import job as ratings
from millrace.plans.ratings.changes import RAW_CHANGES_SCHEMA
from millrace.plans.steps import run_concurrently
from millrace.plans.taxi import job as taxi
from millrace.plans.taxi.files import (
    TRIPS_SCHEMA,
    aggregate_by_file_month,
    read_period,
    read_trips,
)
from millrace.plans.taxi.profile import detect_fare_anomalies
from millrace.plans.taxi.trips import enrich
from millrace.sources.csv_files import MalformedCsvError
from tests.awkward import make_trip, write_parquet
from tests.helpers import rows

DEEDS_HEADER = (
    "latitude,id_mutation,type_local,valeur_fonciere,surface_reelle_bati,date_mutation,"
    "code_postal,nom_commune,code_departement,nombre_pieces_principales,longitude"
)
ACCIDENT_FILES = {
    "accidents": [
        "Num_Acc;jour;mois;an;hrmn;lum;dep;com;atm;adr;lat;lon",
        *['1;7;1;2018;08:00;1;01;01001;2;" Été; ""sud"" ";44,5;-0,5'] * 2,
        "2;30;2;2018;09:00;1;2A;;;;x;",
    ],
    "places": ["num_acc;catr;voie;nbv;surf;vma", "1;4;a;2;1;50", "1;3;b;2;1;50"],
    "vehicles": [
        "num_acc;id_vehicule;num_veh;catv;choc",
        "1;10;A01;7;1",
        "1;11;B01;1;1",
    ],
    "persons": [
        "num_acc;id_usager;id_vehicule;catu;grav;sexe;an_nais",
        *["1;100;10;1;2;1;1990"] * 2,
        *["1;101;10;2;2;2;1991", "2;102;10;3;1;1;", "404;103;10;1;2;1;1990"],
    ],
}


@pytest.fixture
def source(tmp_path) -> Path:
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(autouse=True)
def job_messages(caplog):
    caplog.set_level(logging.INFO, "millrace")


def read_report_lines(output_dir: str, report_name: str) -> list[str]:
    (file,) = Path(output_dir, "gold", report_name).glob("*.csv")
    return file.read_text("utf-8").splitlines()


def list_partition_dirs(output_dir: str, table_name: str) -> list[str]:
    return sorted(
        partition.name
        for partition in Path(output_dir, "silver", table_name).glob("*=*")
    )


def test_ratings_pipeline_end_to_end(spark, source, output):
    lines = [f"{user},1,4.5,1520000000" for user in range(50)]
    lines += ["0,1,3.0,1520000000", "0,2,2.0,0", "1,2,good,0", "2,2,9.0,0"]
    (source / "ratings.csv").write_text(
        "\n".join(["userId,movieId,rating,timestamp", *lines])
    )
    films_csv = 'movieId,title,genres\r\n1,"""A"", The (1999)",Saga|Heist\r\n2,B,Saga\r\n3,,Saga\r\n'
    (source / "movies.csv").write_text(films_csv)
    Path(output, "silver", "ratings", "rating_year=1999").mkdir(parents=True)

    assert rows(ratings.run(spark, str(source), output)) == [
        ("genre_popularity", 2, None, 101),
        ("ratings_by_year", 2, None, 51),
        ("raw_films", 3, None, None),
        ("raw_ratings", 54, None, None),
        ("silver_films", 2, 1, None),
        ("silver_ratings", 51, 3, None),
        ("top_films", 1, None, 50),
        ("top_films_by_genre", 2, None, 100),
        ("user_activity", 50, None, 51),
    ]
    assert list_partition_dirs(output, "ratings") == [
        "rating_year=1970",
        "rating_year=2018",
    ]
    assert read_report_lines(output, "top_films")[1:] == [
        '1,"""A"", The (1999)",50,4.5'
    ]
    assert read_report_lines(output, "genre_popularity") == [
        "genre,n_ratings,n_films,avg_rating",
        "Saga,51,2,4.45",
        "Heist,50,1,4.5",
    ]

    changes = [
        (0, 2, 1.0, 0, datetime(2025, 1, 1)),
        (1, 2, 5.0, 0, datetime(2025, 1, 1)),
    ]
    write_parquet(source / "changes" / "1.parquet", changes, RAW_CHANGES_SCHEMA)
    outcomes_df = ratings.run_changes(spark, str(source / "changes"), output)
    assert rows(outcomes_df) == [("inserted", 1), ("kept", 50), ("updated", 1)]

    profiles_df = ratings.run_user_profiles(spark, f"{output}/silver", output)
    assert rows(profiles_df)[0] == (
        0,
        2,
        date(1970, 1, 1),
        date(2018, 3, 2),
        2,
        2.75,
        3.75,
        "Saga",
        2,
    )

    recommendations_df = ratings.run_recommendations(spark, output).select(
        "user_id", "movie_id"
    )
    assert rows(recommendations_df) == [(user, 2) for user in range(2, 50)]


def test_property_sales_job_builds_monthly_summary_from_gzip(
    spark, source, output, caplog
):
    lines = [
        *["46.2,d1,Maison,200000,100,2023-12-05,01000,Bourg,01,4,5.2"] * 2,
        "46.2,d2,Maison,200100,100,2022-12-01,01000,Bourg,01,4,5.2",
        "46.2,d3,Appartement,300000,50,unknown,01000,Bourg,01,2,5.2",
        '46.2,d4,Maison,"62,5",100,2023-01-05,01000,Bourg,01,4,5.2',
        "46.2,d5,Maison,1,100,2023-01-05,01000,Bourg,01,4,5.2",
    ]
    (source / "01.csv.gz").write_bytes(
        gzip.compress("\n".join([DEEDS_HEADER, *lines]).encode())
    )
    for _ in range(2):
        summary_df = property_sales.run(spark, str(source), output)
    assert rows(summary_df) == [
        (None, "Appartement", 1, 6000.0),
        (12, "Maison", 2, 2001.0),
    ]
    assert "repeats: 1 rows removed, 4 left" in caplog.text


def test_property_sales_job_fails_on_missing_column_before_writing(
    spark, source, output
):
    (source / "01.csv").write_text(DEEDS_HEADER.replace("type_local", "kind"))
    with pytest.raises(MissingColumnError, match="type_local"):
        property_sales.run(spark, str(source), output)
    assert not Path(output).exists()


def test_accidents_job_reads_latin_1_files(spark, source, output):
    for name, lines in ACCIDENT_FILES.items():
        (source / f"{name}.csv").write_text("\n".join(lines), "latin-1")
    report_df = accidents.run(spark, str(source), output)
    assert rows(report_df) == [(None, None, None, 1, 1, 1), (2, 3, 7, 2, 2, 1)]
    assert rows(accidents.ingest(spark, str(source / "accidents.csv"), output)) == [
        (1, date(2018, 1, 7), 1, "01", 2, ' Été; "sud" ', 44.5, -0.5),
        (2, None, None, "2A", None, None, None, None),
    ]


def test_read_trips_normalizes_column_names_and_handles_schema_evolution(spark, source):
    source_schema = TRIPS_SCHEMA.replace("pu_location_id", "PULocationID")
    columns = source_schema.replace("do_location_id", "DOLocationID").split(",")
    write_parquet(
        source / "trips_2024-12.parquet", [make_trip()[:10]] * 2, ",".join(columns[:10])
    )
    assert rows(aggregate_by_file_month(read_trips(spark, str(source)))) == [
        ("2024-12", 2, 24.0, 0, None)
    ]

    write_parquet(
        source / "trips_2025-01.parquet",
        [make_trip(fee=0.75)[:11]],
        ",".join(columns[:11]),
    )
    trips_df = read_trips(spark, str(source))
    assert rows(trips_df.select("pu_location_id", "do_location_id").distinct()) == [
        (1, 2)
    ]
    assert rows(aggregate_by_file_month(trips_df)) == [
        ("2024-12", 2, 24.0, 0, None),
        ("2025-01", 1, 12.0, 1, 0.75),
    ]


def test_csv_jobs_fail_on_unclosed_quote_instead_of_dropping_rows(
    spark, source, output
):
    def make_malformed_csv(header: str, line: str, field: str) -> str:
        return "\n".join(
            [header, line, line.replace(field, f'"{field}'), *[line] * 998]
        )

    for name, lines in ACCIDENT_FILES.items():
        (source / f"{name}.csv").write_text("\n".join(lines), "latin-1")
    accident = "1;7;1;2018;08:00;1;01;01001;2;Rue;;"
    deed = "1,d,Maison,200000,100,,,Bourg,01,4,5"
    (source / "accidents.csv").write_text(
        make_malformed_csv(ACCIDENT_FILES["accidents"][0], accident, "Rue")
    )
    (source / "deeds.csv").write_text(make_malformed_csv(DEEDS_HEADER, deed, "Bourg"))
    (source / "movies.csv").write_text(
        make_malformed_csv("movieId,title,genres", "1,Film,Saga", "Film")
    )
    (source / "ratings.csv").write_text("userId,movieId,rating,timestamp")
    jobs = [ratings.run, accidents.run, accidents.ingest, property_sales.run]
    for job, name in zip(jobs, ["", "", "accidents.csv", "deeds.csv"]):
        with pytest.raises(MalformedCsvError):
            job(spark, str(source / name), output)


def test_ratings_job_rejects_swapped_columns(spark, source, output):
    (source / "ratings.csv").write_text("movieId,userId,rating,timestamp\n1,2,3.0,4")
    (source / "movies.csv").write_text("movieId,title,genres\n1,Film,Saga")
    with pytest.raises(Exception, match="ratings.csv"):
        ratings.run(spark, str(source), output)


def corrupt_data_files(directory: Path) -> None:
    """Add an invalid Parquet file so that any scan of the directory fails."""
    (directory / "spoiled.parquet").write_text("not Parquet")


def test_property_reports_prune_partitions_by_department(spark, source, output):
    lines = [f"1,d,Maison,{n}00000,100,2023-0{n}-05,,Bourg,01,4,5" for n in (2, 3)]
    (source / "a.csv").write_text("\n".join([DEEDS_HEADER, *lines]))
    legacy_records = [
        DEEDS_HEADER.split(",")[-2:0:-1],
        "4,1,Ville,,2020-01-01,50,450000,Maison,d".split(","),
    ]
    (source / "b.csv").write_text("\n".join(map(",".join, legacy_records)))
    cli.main(
        ["property", str(source), output, "--by-department", "--optional-coordinates"]
    )
    corrupt_data_files(Path(output, "silver", "sales", "code_departement=1"))
    cli.main(
        ["property-reports", f"{output}/silver/sales", output, "--department", "01"]
    )
    assert read_report_lines(output, "property_commune_ranking")[1:] == [
        "01,Bourg,2,2500.0,1"
    ]
    assert (
        read_report_lines(output, "property_monthly_trend")[2]
        == "2023,3,1,3000.0,2000.0,50.0"
    )


def test_accident_reports_prune_partitions_by_year_range(spark, source, output):
    for name, lines in ACCIDENT_FILES.items():
        (source / f"{name}.csv").mkdir()
        (source / f"{name}.csv" / "2018.csv").write_text("\n".join(lines), "latin-1")
    extra_column_csv = (
        f"extra;{ACCIDENT_FILES['accidents'][0]}\nx;404;1;1;2019;;;75;;;;;"
    )
    (source / "accidents.csv" / "2019.csv").write_text(extra_column_csv)
    accidents.run(spark, str(source), output)
    cli.main(["accident-reports", f"{output}/silver", output])
    assert read_report_lines(output, "accidents_yearly_trend")[1:] == [
        "2018,2,2,",
        "2019,1,1,-50.0",
    ]
    corrupt_data_files(Path(output, "silver", "accidents", "an=2019"))
    cli.main(["accident-reports", f"{output}/silver", output, "--last-year", "2018"])
    assert read_report_lines(output, "accident_department_ranking")[1:] == [
        "01,1,2,2,1",
        "2A,1,1,0,1",
    ]


def test_taxi_reports_prune_partitions_by_date_range(spark, source, output):
    days = ["2024-01-30", "2024-01-31", "2024-02-29", "2024-03-01"]
    write_parquet(
        source / "trips" / "1.parquet",
        [make_trip(f"{d} 00:00", month=d[:7]) for d in days],
        TRIPS_SCHEMA,
    )
    (source / "zones.csv").write_text("id,borough,zone,service\n1,Harbour,Quay,Inner")
    report_args = [
        f"{source}/zones.csv",
        output,
        "--start",
        "2024-01-31",
        "--end",
        "2024-03-01",
    ]
    for ingest_job, table_name, report_job in [
        ("billed", "billed_trips", "period"),
        ("months", "trips", "reports"),
    ]:
        cli.main([f"taxi-{ingest_job}", f"{source}/trips", output])
        corrupt_data_files(Path(output, "silver", table_name, "pickup_month=2024-03"))
        cli.main([f"taxi-{report_job}", f"{output}/silver/{table_name}", *report_args])
    assert [line[:10] for line in read_report_lines(output, "daily_trend")[1:]] == days[
        1:3
    ]
    assert read_report_lines(output, "top_trips")[1] == "1,1,Harbour,Quay,12.0,50.0"
    assert read_report_lines(output, "taxi_top_routes")[1:] == [
        "1,1,2,Harbour,Quay,,,2"
    ]
    assert read_period(
        spark, f"{output}/silver/trips", None, datetime(2020, 1, 1)
    ).isEmpty()


def test_taxi_history_loads_mixed_schemas_and_rejects_lossy_casts(
    spark, source, output
):
    (source / "trips_2024-01.csv").write_text(
        "total_amount,passenger_count\n1.0E7,2.0\n"
    )
    write_parquet(source / "trips [a]_2024-02.parquet", [(3,)], "passenger_count int")
    write_parquet(
        source / "trips_2024-03.parquet",
        [(5, 4.0)],
        "total_amount int, passenger_count double",
    )
    history_df = taxi.run_history(spark, str(source), output)
    expected = [("2024-01", 2, 1e7), ("2024-02", 3, None), ("2024-03", 4, 5.0)]
    assert (
        rows(history_df.select("file_month", "passenger_count", "total_amount"))
        == expected
    )

    write_parquet(source / "trips_2024-04.parquet", [(1.5,)], "passenger_count double")
    with pytest.raises(Exception, match="passenger_count .* bigint: 1.5"):
        taxi.run_history(spark, str(source), output)


def test_trips_with_extreme_distances_and_fares_are_retained(table):
    extremes = [(2e12, 10.0), (1e12, 8.0467e9), (1.0, 1.60934e17), (1e300, 1e300)]
    trips_df = table(
        [
            (*make_trip()[:3], miles, *make_trip()[4:7], fare, *make_trip()[8:])
            for miles, fare in extremes
        ],
        TRIPS_SCHEMA,
    )
    fares_per_km = [row.fare_per_km for row in enrich(trips_df).collect()]
    assert fares_per_km == [0.0, 0.01, pytest.approx(1e17), 0.62]
    assert detect_fare_anomalies(trips_df).count() == 0


def test_run_concurrently_raises_after_remaining_steps_finish(spark):
    counts = []
    steps = {
        "bad": lambda: 1 / 0,
        "slow": lambda: counts.append(spark.range(9).count()),
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, steps)
    assert counts == [9]


def test_cli_runs_batch_streaming_and_sql_commands(spark, source, output, capsys):
    (source / "text.txt").write_text("to be\nor not to")
    cli.main(["words", str(source / "text.txt"), output])
    assert "|to 2" in capsys.readouterr().out

    write_parquet(source / "trips" / "1.parquet", [make_trip()] * 3, TRIPS_SCHEMA)
    (source / "zones.csv").write_text(
        "LocationID,Borough,Zone,service_zone\n1,Harbour,Quay,Inner"
    )
    paths = [
        f"{source}/trips",
        f"{source}/zones.csv",
        f"{output}/totals",
        f"{output}/progress",
    ]
    cli.main(["stream-boroughs", *paths, "--catch-up-only"])
    table_args = [
        "--table",
        f"totals={output}/totals",
        "--table",
        f"listed={source}/zones.csv",
    ]
    cli.main(
        [
            "sql",
            "SELECT Zone, revenue FROM totals JOIN listed USING (borough)",
            *table_args,
        ]
    )
    assert "|Quay|36.0" in capsys.readouterr().out


def test_cli_reports_missing_input_path(spark, source, output):
    with pytest.raises(SystemExit, match="ratings.csv"):
        cli.main(["ratings", str(source), output])
