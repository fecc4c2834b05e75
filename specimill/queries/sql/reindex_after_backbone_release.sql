-- uses: interpret_taxonomy as earlier, next_backbone as backbone, interpret_taxonomy as later
SELECT id, earlier.match_type AS old_match_type, later.match_type AS new_match_type,
    earlier.accepted_key AS old_accepted_key, later.accepted_key AS new_accepted_key,
    earlier.family AS old_family, later.family AS new_family
FROM earlier JOIN later USING (id)
WHERE id IN (SELECT id FROM (FROM earlier EXCEPT FROM later))
