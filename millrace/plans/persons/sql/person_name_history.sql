-- uses: person_changes
WITH turns AS (
    FROM person_changes
    WINDOW life AS (PARTITION BY id ORDER BY change_no)
    QUALIFY deleted OR lag(deleted, 1, true) OVER life OR firstname IS DISTINCT FROM lag(firstname) OVER life
)
SELECT id, (count(*) FILTER (NOT deleted) OVER life)::INTEGER AS version_no, firstname, changed_at AS valid_from,
       lead(changed_at) OVER life AS valid_to
FROM turns
WINDOW life AS (PARTITION BY id ORDER BY change_no)
QUALIFY NOT deleted
