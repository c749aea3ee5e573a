-- Listings with gaps. A page is readable if it is a JSON object whose lists hold objects with
-- a text name.
with pages as (
  select distinct listing_id, page, model_name, body from listing_pages
), parsed as (
  select *, case when json_valid(body) then body end as doc from pages
), read as (
  select listing_id, page, model_name, coalesce(
    json_type(doc) = 'OBJECT'
    and coalesce(json_type(doc, '$.registered_models'), 'NULL') in ('NULL', 'ARRAY')
    and coalesce(json_type(doc, '$.model_versions'), 'NULL') in ('NULL', 'ARRAY')
    and len(list_filter(json_type(doc, '$.registered_models[*].name') || json_type(doc, '$.model_versions[*].name'),
                        lambda t: t = 'VARCHAR'))
        = coalesce(json_array_length(doc, '$.registered_models'), 0) + coalesce(json_array_length(doc, '$.model_versions'), 0),
    false) as readable,
    coalesce(doc ->> '$.next_page_token', '') != '' as more
  from parsed
), states as (
  select listing_id, arg_min(coalesce(model_name, ''), page) as model_name, count(*) as pages_landed,
    greatest(max(page), 0) - count(*) filter (page >= 1) as missing_pages,
    count(*) filter (not readable) as unreadable_pages, arg_max(readable and more, page) as open_end
  from read group by listing_id
)
select listing_id, nullif(model_name, '') as model_name, pages_landed, missing_pages, unreadable_pages, open_end
from states where missing_pages > 0 or unreadable_pages > 0 or open_end
