WITH RECURSIVE
peaks AS MATERIALIZED (FROM alignments WHERE isfinite(average_rt_min) AND isfinite(average_mz) AND average_mz > 0),
links AS MATERIALIZED (
    SELECT a.row_id AS src, b.row_id AS dst
    FROM peaks a JOIN peaks b USING (ion_mode)
    WHERE abs(a.average_mz - b.average_mz) <= 0.00001::DOUBLE * least(a.average_mz, b.average_mz)
      AND abs(a.average_rt_min - b.average_rt_min) <= 0.2::DOUBLE
),
reached AS (
    SELECT src AS row_id, src AS origin FROM links GROUP BY src HAVING min(dst) = src
    UNION SELECT dst, origin FROM reached JOIN links ON src = row_id
),
placed AS MATERIALIZED (SELECT row_id, min(origin) AS consensus_id FROM reached GROUP BY row_id),
sizes AS (
    SELECT consensus_id, count(*) AS n_peaks, count(DISTINCT experiment_id) AS n_experiments
    FROM placed JOIN peaks USING (row_id) GROUP BY consensus_id
),
winners AS (
    SELECT consensus_id, inchikey AS consensus_inchikey
    FROM placed JOIN confident USING (row_id) GROUP BY consensus_id, inchikey
    QUALIFY row_number() OVER (PARTITION BY consensus_id ORDER BY count(*) DESC, inchikey) = 1
)
SELECT * FROM placed JOIN sizes USING (consensus_id) LEFT JOIN winners USING (consensus_id)
