with tickets as (
  select TaskListItemID, min(TaskListItemCreated) as opened_at from complaints where TaskListItemID is not null group by 1
), resolved as (
  select t.TaskListItemID, min(changed_at) as first_resolved_at
  from tickets t join ticket_status_changes s on s.TaskListItemID = t.TaskListItemID
  where lower(trim(new_status)) = 'resolved' and changed_at >= opened_at group by 1
), departments as (
  select distinct TaskListItemID, coalesce(upper(EMP_CLASS_7), 'UNASSIGNED') as owner_department
  from complaints left join employees
    on case when contains(AssignedUserName, '@') then split_part(AssignedUserName, '@', 1) when AssignedUserName is not null then '' end
     = case when contains(EMP_EMAIL_ADR, '@') then split_part(EMP_EMAIL_ADR, '@', 1) when EMP_EMAIL_ADR is not null then '' end
), watched as (
  select owner_department, first_resolved_at < date '2026-07-01' is true as done,
    date_diff('day', opened_at::date, case when done then first_resolved_at::date else date '2026-07-01' end) as days
  from tickets left join resolved using (TaskListItemID) join departments using (TaskListItemID)
  where opened_at < date '2026-07-01'
), times as (
  select owner_department, days, count(*) as resolved from watched where done group by all
), risks as (
  select t.owner_department, t.days, count(*) as at_risk, any_value(resolved) as resolved
  from times t join watched w on w.owner_department = t.owner_department and w.days >= t.days group by all
)
select owner_department, days, at_risk, resolved,
  product(1 - resolved / at_risk) over (partition by owner_department order by days) from risks
