-- uses: joint_report
SELECT * FROM joint_report
