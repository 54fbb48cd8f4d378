"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

LINE_DEDUP_SQL = rf"""
with lines as (
    select doc_id, unnest(parts) as line, generate_subscripts(parts, 1) as position,
        regexp_replace(unnest(lowered), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') as key
    from (
        select *, string_split(coalesce(text, ''), chr(10)) as parts, string_split({_LOWERCASE_TEXT_SQL}, chr(10)) as lowered
        from documents)
), shared as (
    select key, max(doc_id) as keeper from lines where length(key) >= 20 group by key having count(distinct doc_id) >= 3
)
select doc_id, count(*) as n_lines, count(*) filter (doc_id < keeper) as n_dropped,
    sha256(coalesce(string_agg(line, chr(10) order by position) filter (keeper is null or doc_id = keeper), ''))
        as kept_sha256
from lines left join shared using (key) group by doc_id
"""

NEAR_DEDUP_COMPONENTS_SQL = rf"""
with recursive shingles as (
    select distinct doc_id, array_to_string(words[start:start + 4], ' ') as shingle
    from (select doc_id, words, unnest(range(1, greatest(len(words) - 4, sign(len(words))) + 1)) as start
        from (select doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') as words from documents))
), sizes as (
    select doc_id, count(shingle) as n_shingles from documents left join shingles using (doc_id) group by doc_id
), links as (
    select one, other from (
        select a.doc_id as one, b.doc_id as other, count(*) as shared
        from shingles a join shingles b using (shingle) group by all
    ) join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reach as (
    select doc_id, doc_id as reached from sizes union select doc_id, other from reach join links on one = reached
)
select doc_id, n_shingles, min(reached) as component_id, min(reached) = doc_id as kept
from sizes join reach using (doc_id) group by doc_id, n_shingles
"""
