with texts as (
  select date_trunc('month', TaskListItemCreated) as month, row_number() over () as id,
    list_transform(regexp_extract_all(ComplaintSummary, '\p{L}+'), lambda x: lower(x)) as words
  from complaints where TaskListItemCreated is not null and ComplaintSummary is not null
), totals as (
  select month, count(*) as n from texts group by month
), phrases as (
  select distinct month, id, unnest(list_transform(words[:-2], lambda x, i: x || ' ' || words[i + 1])) as phrase from texts
), counts as (
  select month, phrase, count(*) as complaints from phrases group by all
)
select strftime(c.month, '%Y-%m'), c.phrase, c.complaints, c.complaints / t.n, coalesce(p.complaints, 0) / b.n
from counts c join totals t on t.month = c.month
left join totals b on b.month = c.month - interval 1 month
left join counts p on p.month = c.month - interval 1 month and p.phrase = c.phrase
