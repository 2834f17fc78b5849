with tickets as (
  select TaskListItemID, min(TaskListItemCreated) as opened_at from complaints where TaskListItemID is not null group by 1 having opened_at is not null
), departments as (
  select distinct TaskListItemID, coalesce(upper(EMP_CLASS_7), 'UNASSIGNED') as owner_department
  from complaints left join employees on split_part(AssignedUserName, '@', 1) = split_part(EMP_EMAIL_ADR, '@', 1)
    and contains(AssignedUserName, '@') and contains(EMP_EMAIL_ADR, '@')
    or (not contains(AssignedUserName, '@') or AssignedUserName like '@%') and (not contains(EMP_EMAIL_ADR, '@') or EMP_EMAIL_ADR like '@%')
), steps as (
  select t.TaskListItemID, opened_at, changed_at, lower(trim(new_status)) as status
  from tickets t join ticket_status_changes s on s.TaskListItemID = t.TaskListItemID
  where changed_at >= opened_at and lower(trim(new_status)) in ('resolved', 'reopened')
  qualify status <> lag(status, 1, 'reopened') over (partition by t.TaskListItemID order by changed_at, status desc)
), moves as (
  select TaskListItemID, opened_at::date as day, 'opened' as status from tickets
  union all select TaskListItemID, changed_at::date, status from steps
), days as (
  select owner_department, unnest(generate_series(min(opened_at::date), date '2026-06-30', interval 1 day))::date as day
  from tickets join departments using (TaskListItemID) group by owner_department
), counts as (
  select owner_department, day, count(*) filter (status = 'opened') as opened,
    count(*) filter (status = 'resolved') as resolved, count(*) filter (status = 'reopened') as reopened
  from moves join departments using (TaskListItemID) group by all
)
select owner_department, day, coalesce(opened, 0), coalesce(resolved, 0), coalesce(reopened, 0),
  sum(coalesce(opened + reopened - resolved, 0)) over (partition by owner_department order by day)
from days left join counts using (owner_department, day)
