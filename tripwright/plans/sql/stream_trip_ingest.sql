-- Typed trips of every valid data line, as ingestion of the whole table gives.
{ingest_trip_csv}
