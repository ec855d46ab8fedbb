-- Distinct phenotype ids with the subject label used in file names.
SELECT DISTINCT participant_id,
       CASE WHEN starts_with(participant_id, 'sub-') THEN participant_id ELSE 'sub-' || participant_id END AS subject
FROM participants
