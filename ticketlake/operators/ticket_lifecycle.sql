with tickets as (
  select TaskListItemID, min(TaskListItemCreated) as opened_at from complaints where TaskListItemID is not null group by 1
), log as (
  select distinct t.TaskListItemID, changed_at, lower(trim(new_status)) as status
  from tickets t join ticket_status_changes s on s.TaskListItemID = t.TaskListItemID
  where changed_at is not null and lower(trim(new_status)) in ('resolved', 'reopened') and (opened_at is null or changed_at >= opened_at)
), steps as (
  select *, status is distinct from lag(status, 1, 'reopened') over (partition by TaskListItemID order by changed_at, status = 'reopened') as counts from log
)
select t.TaskListItemID, any_value(opened_at) as opened_at,
  min(changed_at) filter (status = 'resolved') as first_resolved_at,
  count(*) filter (status = 'reopened') as reopen_count,
  case when arg_max(status, (changed_at, status = 'reopened')) = 'resolved' then max(changed_at) end as closed_at
from tickets t left join (select * from steps where counts) s on s.TaskListItemID = t.TaskListItemID
group by 1
