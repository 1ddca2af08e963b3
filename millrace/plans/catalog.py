"""Catalog of the raw tables that the ``queries`` modules read from a data directory."""

from millrace.plans.accidents.tables import SCHEMAS as ACCIDENT_SCHEMAS
from millrace.plans.ratings.changes import RAW_CHANGES_SCHEMA
from millrace.plans.ratings.silver import RAW_FILMS_SCHEMA, RAW_RATINGS_SCHEMA
from millrace.plans.stations.feeds import DOCUMENTS_SCHEMA as FETCHED_DOCUMENTS
from millrace.plans.taxi.files import TRIPS_SCHEMA, ZONES_SCHEMA
from millrace.sources.tables import RawTable

FILM_RATINGS = RawTable("film_ratings", RAW_RATINGS_SCHEMA)
FILMS = RawTable("films", RAW_FILMS_SCHEMA)
RATING_CHANGES = RawTable("rating_changes", f"{RAW_CHANGES_SCHEMA}, batch_no int")
CSV_LINES = RawTable("csv_lines", "file_name string, line_no bigint, line_text string")

TAXI_TRIPS = RawTable("taxi_trips", TRIPS_SCHEMA)
TAXI_ZONES = RawTable("taxi_zones", ZONES_SCHEMA)

# No explicit schema: columns vary between releases, and a schema would read missing ones as null.
PROPERTY_DEEDS = RawTable("property_deeds")

ACCIDENTS = RawTable("accidents", ACCIDENT_SCHEMAS["accidents"])
ACCIDENT_PLACES = RawTable("accident_places", ACCIDENT_SCHEMAS["places"])
ACCIDENT_VEHICLES = RawTable("accident_vehicles", ACCIDENT_SCHEMAS["vehicles"])
ACCIDENT_PERSONS = RawTable("accident_persons", ACCIDENT_SCHEMAS["persons"])

STATION_FEEDS = RawTable("station_feeds", FETCHED_DOCUMENTS)

DOCUMENTS = RawTable("documents", "text string")
