-- uses: person_changes
SELECT id, firstname, changed_at AS updated_at
FROM person_changes
QUALIFY change_no = max(change_no) OVER (PARTITION BY id) AND NOT deleted
