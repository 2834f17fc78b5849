"""Column specifications of the landed CSV inputs (name -> type)."""

COMPLAINT_FIELDS = {
    "TaskListItemID": "bigint",
    "CompanyName": "string",
    "TaskListItemCreated": "timestamp",
    "LastUpdateDateTime": "timestamp",
    "AssignedUserName": "string",
    "Channel": "string",
    "ComplaintSummary": "string",
}

EMPLOYEE_FIELDS = {
    "EMP_ID": "bigint",
    "EMP_SORT_NAME": "string",
    "EMP_EMAIL_ADR": "string",
    "EMP_CLASS_7": "string",
    "EMP_MGR_ID": "bigint",
}
