"""School register reports against their reference SQL at sf0.01 and on the odd copy."""

from __future__ import annotations

import pytest

from tessera.plans import school as S

from compare import assert_same, duck

CASES = [
    (S.higher_in_first_course, S.HIGHER_IN_FIRST_COURSE_SQL, False),
    (S.took_both_courses, S.TOOK_BOTH_COURSES_SQL, False),
    (S.average_at_least, S.AVERAGE_AT_LEAST_SQL, False),
    (S.average_then_names, S.AVERAGE_THEN_NAMES_SQL, False),
    (S.students_with_scores, S.STUDENTS_WITH_SCORES_SQL, False),
    (S.student_totals, S.STUDENT_TOTALS_SQL, False),
    (S.student_totals_all, S.STUDENT_TOTALS_ALL_SQL, False),
    (S.teachers_with_surname, S.TEACHERS_WITH_SURNAME_SQL, False),
    (S.taught_by, S.TAUGHT_BY_SQL, False),
    (S.missing_courses, S.MISSING_COURSES_SQL, False),
    (S.shares_a_course, S.SHARES_A_COURSE_SQL, False),
    (S.covers_anchor_courses, S.COVERS_ANCHOR_COURSES_SQL, False),
    (S.same_courses_as_anchor, S.SAME_COURSES_AS_ANCHOR_SQL, False),
    (S.teacher_overlap, S.TEACHER_OVERLAP_SQL, False),
    (S.none_of_teacher, S.NONE_OF_TEACHER_SQL, False),
    (S.all_courses, S.ALL_COURSES_SQL, False),
    (S.repeated_failures, S.REPEATED_FAILURES_SQL, False),
    (S.low_in_course, S.LOW_IN_COURSE_SQL, True),
    (S.low_in_course_rows, S.LOW_IN_COURSE_ROWS_SQL, False),
    (S.average_ranking, S.AVERAGE_RANKING_SQL, True),
    (S.grade_bands, S.GRADE_BANDS_SQL, True),
    (S.score_histogram, S.SCORE_HISTOGRAM_SQL, False),
    (S.rank_in_course, S.RANK_IN_COURSE_SQL, False),
    (S.rank_totals, S.RANK_TOTALS_SQL, False),
    (S.top_three, S.TOP_THREE_SQL, False),
    (S.top_two, S.TOP_TWO_SQL, False),
    (S.bottom_two, S.BOTTOM_TWO_SQL, False),
    (S.course_averages, S.COURSE_AVERAGES_SQL, False),
    (S.best_for_teacher, S.BEST_FOR_TEACHER_SQL, False),
    (S.single_best_for_teacher, S.SINGLE_BEST_FOR_TEACHER_SQL, False),
    (S.tied_scores, S.TIED_SCORES_SQL, False),
    (S.enrollment, S.ENROLLMENT_SQL, False),
    (S.popular_courses, S.POPULAR_COURSES_SQL, False),
    (S.min_courses, S.MIN_COURSES_SQL, False),
    (S.min_scores, S.MIN_SCORES_SQL, False),
    (S.count_by_sex, S.COUNT_BY_SEX_SQL, False),
    (S.name_contains, S.NAME_CONTAINS_SQL, False),
    (S.duplicate_names, S.DUPLICATE_NAMES_SQL, False),
    (S.duplicate_names_and_sex, S.DUPLICATE_NAMES_AND_SEX_SQL, False),
    (S.failed_named_course, S.FAILED_NAMED_COURSE_SQL, False),
    (S.all_enrollments, S.ALL_ENROLLMENTS_SQL, False),
    (S.high_scores, S.HIGH_SCORES_SQL, False),
    (S.failing_scores, S.FAILING_SCORES_SQL, False),
    (S.above_in_course, S.ABOVE_IN_COURSE_SQL, False),
    (S.born_in_year, S.BORN_IN_YEAR_SQL, False),
    (S.age_by_calendar_year, S.AGE_BY_CALENDAR_YEAR_SQL, False),
    (S.age_in_years, S.AGE_IN_YEARS_SQL, False),
    (S.birthdays_this_week, S.BIRTHDAYS_THIS_WEEK_SQL, False),
    (S.birthdays_next_week, S.BIRTHDAYS_NEXT_WEEK_SQL, False),
    (S.birthdays_this_month, S.BIRTHDAYS_THIS_MONTH_SQL, False),
    (S.birthdays_next_month, S.BIRTHDAYS_NEXT_MONTH_SQL, False),
    (S.student_report, S.STUDENT_REPORT_SQL, False),
    (S.course_report, S.COURSE_REPORT_SQL, False),
    (S.teacher_load, S.TEACHER_LOAD_SQL, False),
    (S.course_failures, S.COURSE_FAILURES_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, folder, odd_folder, fn, sql, ordered, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(fn(spark, path), duck(path), sql, ordered=ordered)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_grade_bands_detail(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(S.grade_bands(spark, path, detail=True), duck(path), S.GRADE_BANDS_DETAIL_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_average_ranking_detail(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(S.average_ranking(spark, path, detail=True), duck(path), S.AVERAGE_RANKING_DETAIL_SQL, ordered=True)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_course_list_universe(spark, folder, odd_folder, which):
    path = folder if which == "sf0.01" else odd_folder
    assert_same(S.missing_courses(spark, path, universe="courses"), duck(path), S.MISSING_LISTED_COURSES_SQL)
    assert_same(S.all_courses(spark, path, universe="courses"), duck(path), S.ALL_LISTED_COURSES_SQL)
