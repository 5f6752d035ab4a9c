"""Models trained on the timetable to impute missing values and detect anomalies."""
