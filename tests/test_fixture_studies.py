"""Six hand-written studies (made up for the test) through NDJSON loading, staging, the
star schema, the reports and the checks, with results worked out by hand."""

from __future__ import annotations

import os

import pytest

from trialmart.plans import checks, reports, star

STUDIES = [
    '{"protocolSection":{"identificationModule":{"nctId":"S1"},"statusModule":{"overallStatus":"COMPLETED","startDateStruct":{"date":"2020-01","type":"ACTUAL"},"completionDateStruct":{"date":"2020-03-01"},"studyFirstSubmitDate":"2019-12-20"},"designModule":{"studyType":"INTERVENTIONAL","phases":["PHASE1","PHASE2"],"enrollmentInfo":{"count":120}},"conditionsModule":{"conditions":["Asthma","Diabetes"]},"armsInterventionsModule":{"interventions":[{"type":"DRUG","name":"Aspirin"},{"type":"DRUG","name":"Aspirin"}]},"contactsLocationsModule":{"locations":[{"country":"France"},{"country":"France"},{"country":"Spain"}]}},"hasResults":true}',
    '{"protocolSection":{"identificationModule":{"nctId":"S2"},"statusModule":{"overallStatus":"COMPLETED","startDateStruct":{"date":"2019-06-15"},"completionDateStruct":{"date":"2020-06"}},"designModule":{"studyType":"INTERVENTIONAL","phases":["PHASE1","PHASE2"]},"conditionsModule":{"conditions":["Asthma","Asthma"]},"armsInterventionsModule":{"interventions":[{"type":"DRUG","name":"Aspirin"},{"type":"DEVICE","name":"Stent"}]},"contactsLocationsModule":{"locations":[{"country":"France"}]}},"hasResults":false}',
    '{"protocolSection":{"identificationModule":{"nctId":"S3"},"statusModule":{"overallStatus":"TERMINATED","startDateStruct":{"date":"2021-05-10"},"completionDateStruct":{"date":"2021-05"}},"designModule":{"studyType":"INTERVENTIONAL","phases":["PHASE2","PHASE1"]},"conditionsModule":{"conditions":["asthma",null]},"armsInterventionsModule":{"interventions":[{"name":"Placebo"},{"type":"DRUG"},{"type":"DEVICE","name":"Stent"}]},"contactsLocationsModule":{"locations":[{"city":"Nowhere"},{"country":"Korea, Republic of"}]}},"hasResults":false}',
    '{"protocolSection":{"identificationModule":{"nctId":"S4"},"statusModule":{"overallStatus":"RECRUITING","startDateStruct":{"date":"2022"},"completionDateStruct":{"date":"2023-02-30"}},"designModule":{"studyType":"OBSERVATIONAL"},"conditionsModule":{"conditions":["Diabetes"]},"armsInterventionsModule":{"interventions":[]},"contactsLocationsModule":{"locations":[{"country":"Atlantis"}]}},"hasResults":false}',
    '{"protocolSection":{"identificationModule":{"nctId":"S5"},"statusModule":{"overallStatus":"WITHHELD"}}}',
    '{"protocolSection":{"identificationModule":{"nctId":"S6"},"statusModule":{"overallStatus":"AVAILABLE","studyFirstSubmitDate":"2020-03"},"designModule":{"studyType":"EXPANDED_ACCESS"},"conditionsModule":{"conditions":[]},"contactsLocationsModule":{"locations":[{"country":"Spain"}]}},"hasResults":false}',
]


def test_percent_rounds_halves_up(spark):
    from pyspark.sql import functions as F
    from trialmart.functions.labels import percent_half_up
    df = spark.createDataFrame([(201, 20000), (57, 20000), (1, 3), (0, 0)], "p bigint, t bigint")
    got = [r.v for r in df.select(percent_half_up(F.col("p"), F.col("t")).alias("v")).collect()]
    assert got == [1.01, 0.29, 33.33, None]
