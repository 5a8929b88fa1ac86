-- All stations ranked for each code by weighted score. The shorter text must fit in 62 bits.
-- The first entry of "common" is for the whole longer text, and the others are for its slices.
-- uses: substation_candidates
WITH sides AS (
    SELECT
        *,
        CASE WHEN len(code_text) <= len(name_text) THEN code_text ELSE name_text END AS s,
        CASE WHEN len(code_text) <= len(name_text) THEN name_text ELSE code_text END AS l
    FROM substation_candidates
),
masked AS (
    SELECT
        *,
        (1::BIGINT << len(s)) - 1 AS ones,
        list_transform(string_split(l, ''), lambda letter: list_sum(
            list_transform(string_split(s, ''), lambda own, i: (own = letter)::BIGINT << (i - 1))
        )::BIGINT) AS masks
    FROM sides
),
compared AS (
    SELECT
        *,
        list_transform(
            [masks] || list_transform(range(len(l)), lambda i: masks[i + 1:i + len(s)]),
            lambda piece: round_even(200 * (len(s) - bit_count(list_reduce(
                list_prepend(ones, piece), lambda v, m: ((v + (v & m)) | (v - (v & m))) & ones
            ))) / (len(s) + len(piece)), 0)
        ) AS common
    FROM masked
),
scored AS (
    SELECT
        * EXCLUDE (s, l, ones, masks, common),
        CASE
            WHEN s = '' THEN 0
            WHEN len(l) < 1.5 * len(s) THEN common[1]
            WHEN len(l) > 8 * len(s)
                THEN greatest(common[1], round_even(6 * list_max(common[2:]) / 10, 0))
            ELSE greatest(common[1], round_even(9 * list_max(common[2:]) / 10, 0))
        END::INT AS match_score
    FROM compared
)
SELECT
    *,
    row_number() OVER (PARTITION BY substationid ORDER BY match_score DESC, station_no)::INT
        AS candidate_rank
FROM scored
