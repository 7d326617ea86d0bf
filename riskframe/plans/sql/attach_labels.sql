SELECT f.row_pos, f.designation, f.resource_allocation, f.mental_fatigue_score, f.gender_male,
       f.company_type_service, f.wfh_setup_available_yes, l.burn_rate
FROM extra_features f LEFT JOIN extra_labels l ON f.row_pos = l.row_pos
