SELECT * FROM (${claimtide.reports.consumption_report}) AS sheet(
    "Line Source", "Line Date", "Sender Licence", "Hospital Clinic", "City Name", "Area Name",
    "Receiver Licence", "Client Name", "Clinician Licence", "Clinician Name", "Gender",
    "Facility Licence", "Licence Status", "Active From", "Active To", "Provider Licence",
    "Provider Name", "Facility Category", "Phone", "Diagnosis Code", "Diagnosis Name",
    "Drug Code", "Trade Name", "Dose Form", "Quantity", "Atc Code", "Atc Name", "Generic Name",
    "Units", "Line Value"
)
