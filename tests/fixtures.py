"""Hand-made feed contents with known answers (all rows invented for the tests)."""

BASIC_PATIENTS = [
    "patientId,patientName,address,dateOfBirth",
    "1,Ada,1 Elm St,1999-03-14",
    "1,Ada,1 Elm St,1999-03-14",
    "2,Ben,2 Oak St,1999-12-31",
    "3,Cy,3 Ash St,2000-01-01",
    "4,,,1999-7-4",
    "007,Dee,7 Fir St,1998-13-45",
    "x8,Eve,8 Yew St,1999-01-01",
    "-9,Fay,9 Bay St,1999-01-01",
    ",Gus,10 Bay St,1999-01-01",
    '11,Hal,"11 Bay St, Apt 2",1999-01-01',
    "12,Ivy,1999-01-01",
    "13,Jo,13 Bay St,1999-01-01,",
]

BASIC_PRESCRIPTIONS = [
    "100,1,10mg",
    "100,2,5mg",
    "100,3,5mg",
    "101,1,10mg",
    "101,1,10mg",
    "102,4,",
    "103,5,1mg,ignored",
    "104,1,1mg",
    "104,2,1mg",
    "104,3,1mg",
    "104,4,1mg",
    "104,5,1mg",
]

BASIC_DIAGNOSES = [
    "1,1,2023-12-05,flu,104",
    "1,1,2024-01-10,flu,101",
    "2,1,2024-01-10,flu,101",
    "3,1,2024-01-11,cold,102",
    "2,2,2024-01-12,flu,103",
    "1,3,2024-01-20,cold,100",
    "2,3,2024-01-20,cold,102",
    "3,3,2024-01-20,cold,103",
    "99,3,2024-01-20,cold,999",
    "1,1,2024-02-01,flu,102",
    "2,2,2024-02-02,cold,102",
    "1,1,2024-03-01,asthma,102",
    "2,2,2024-03-02,asthma,102",
    "3,3,2024-03-03,asthma,102,ignored",
    "4,4,2024-03-04,cold,102",
]

TIES_DIAGNOSES = [
    "1,1,2024-05-02,flu,100",
    "2,1,2024-05-01,cold,100",
    "3,2,2024-05-03,cold,100",
]
