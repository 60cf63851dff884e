"""Reference implementations of two of the queries in plain DuckDB SQL. Not designed to scale."""

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, line, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS split(line, line_no)
), filled AS (
    SELECT doc_id, list(core) OVER next_three AS cores, list(line_no) OVER next_three AS line_nos
    FROM lines WHERE core != ''
    WINDOW next_three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), later_runs AS (
    SELECT doc_id, line_nos[1] AS first_line, line_nos[n] AS last_line
    FROM filled, range(1, 4) AS lengths(n)
    WHERE n <= len(cores) AND (n = 3 OR length(array_to_string(cores[:n], '')) >= 200)
    QUALIFY row_number() OVER (PARTITION BY cores[:n] ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS line_no, TRUE AS is_removed FROM later_runs
)
SELECT doc_id,
       CASE WHEN count(line) > 0
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (is_removed IS NULL), '') END AS text,
       CAST(count(is_removed) AS INT) AS n_removed_lines
FROM documents LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (doc_id, line_no)
GROUP BY doc_id
"""

QUALITY_RULE_VERDICTS = r"""
WITH texts AS (
    SELECT doc_id, text IS NULL AS is_null, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS eight
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place - back) AS repeated
    FROM (SELECT * FROM windows WHERE place >= 8 QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
         range(8) AS steps(back)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, line, line_no, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core,
           len(regexp_extract_all(core, ' [|»›>·•] ')) AS separators,
           CASE WHEN core = '' THEN NULL
                WHEN regexp_full_match(lower(core), '(back to top|home|log in|menu|next|previous|read more|share|'
                                                    || 'sign in|skip to content)[ .…»]{0,3}')
                  OR separators >= 2 AND len(string_split_regex(core, ' +')) - separators <= 4 * (separators + 1)
                THEN 'navigation'
                WHEN length(core) <= 200 AND regexp_matches(lower(core),
                     'all rights reserved|cookie policy|enable javascript|licensed under|lorem ipsum|powered by|'
                     || 'privacy policy|released under|subscribe to our|terms of service|terms of use|uses cookies')
                THEN 'boilerplate'
                WHEN NOT contains('.!?…:"''”’»)。！？।؟', core[-1])
                  OR len(regexp_extract_all(core, '[#*$%&|<>!]')) > greatest(0.1 * length(core), 2)
                THEN 'punctuation' END AS fault
    FROM texts, unnest(string_split(whole, chr(10))) WITH ORDINALITY AS split(line, line_no)
), cleaned AS (
    SELECT doc_id, count(*) FILTER (core != '') - count(DISTINCT line) FILTER (core != '') AS n_dup_lines,
           CAST(count(*) FILTER (fault = 'navigation') AS INT) AS n_navigation_lines,
           CAST(count(*) FILTER (fault = 'boilerplate') AS INT) AS n_boilerplate_lines,
           CAST(count(*) FILTER (fault = 'punctuation') AS INT) AS n_punctuation_lines,
           coalesce(sum(length(core)) FILTER (fault IS NOT NULL), 0) / greatest(sum(length(core)), 1) AS lost_share,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (fault IS NULL), '') AS remaining
    FROM lines GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND lost_share <= 0.5 AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_share,
       CASE WHEN NOT is_null THEN remaining END AS clean_text
FROM texts JOIN cleaned USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""
