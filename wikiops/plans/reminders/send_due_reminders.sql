-- uses: reminder_optins, explode_reminder_schedules
SELECT optin_page_id, pos, user_name, reminder,
       'User talk:' || user_name AS talk_page,
       'Automatic reminder: 2024-01-15' AS heading,
       concat_ws(
           chr(10),
           'Hello {{subst:BASEPAGENAME}}.',
           '',
           'You have scheduled a reminder for yourself for today, shown below:',
           '----',
           reminder,
           '----',
           'You can now remove the reminder from your schedule at the /RemindMe.json subpage '
               || 'of your userpage.',
           '',
           'Thanks, --~~~~'
       ) AS body
FROM reminder_optins JOIN explode_reminder_schedules USING (user_name)
WHERE state = 'due'
