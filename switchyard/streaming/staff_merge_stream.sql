{{ staffing/staff_merge_changes }}
