-- Shared: the features in order, with their cleaning and preprocessing rules.
SELECT feature, feature_no, cap_mode, cap_limit::DOUBLE AS cap_limit, is_filled, is_clipped, is_logged
FROM (VALUES
    ('util',         1, 'upper', 1,     false, true,  true),
    ('age',          2, 'lower', 18,    false, false, false),
    ('late_30_59',   3, 'upper', 10,    false, true,  false),
    ('debt_ratio',   4, 'upper', 10,    false, true,  true),
    ('income',       5, 'upper', 30000, true,  true,  true),
    ('open_lines',   6, NULL,    NULL,  false, false, false),
    ('late_90',      7, 'upper', 10,    false, true,  false),
    ('real_estate',  8, NULL,    NULL,  false, false, false),
    ('late_60_89',   9, 'upper', 10,    false, true,  false),
    ('dependents',  10, 'upper', 10,    true,  false, false),
    ('sex_num',     11, NULL,    NULL,  false, false, false)
) rules(feature, feature_no, cap_mode, cap_limit, is_filled, is_clipped, is_logged)
