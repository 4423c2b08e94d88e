-- uses: tyre_rows
SELECT *, json_object(
    'Driver', driver, 'DriverNumber', driver_number, 'LapNumber', lap_number, 'Stint', stint,
    'Compound', compound, 'TyreLife', tyre_life, 'FreshTyre', fresh_tyre
)::VARCHAR AS record
FROM tyre_rows
