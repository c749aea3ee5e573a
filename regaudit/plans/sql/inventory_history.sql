-- A period begins where the extraction before lacks an equal row, and ends where the next one
-- does. Sorted alike, the n-th beginning and the n-th end belong together.
with times as (
  select extracted_at, row_number() over (order by extracted_at) as seq
  from (select distinct extracted_at from inventory)
), held as (
  select distinct i.* exclude (extracted_at), t.seq from inventory i join times t using (extracted_at)
), begins as (
  select *, row_number() over () as n
  from (select * from held except select * replace (seq + 1 as seq) from held order by all)
), ends as (
  select seq as last_seq, row_number() over () as n
  from (select * from held except select * replace (seq - 1 as seq) from held order by all)
)
select begins.* exclude (seq, n), b.extracted_at as valid_from, e.extracted_at as valid_to
from begins join ends using (n) join times b using (seq) left join times e on e.seq = last_seq + 1
