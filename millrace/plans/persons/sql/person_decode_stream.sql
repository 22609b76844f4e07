-- uses: person_archive_parquet
SELECT id, firstname FROM person_archive_parquet
